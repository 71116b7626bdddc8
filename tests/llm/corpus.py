"""Small synthetic corpora for the tests."""

from random import Random

from scorelab.llm.tables import SCHEMAS
from scorelab.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12 + 34 = 46",
    "a",
    "Two Words",
    "we're  here,\n\n  they'll   go  ",
    "İstanbul ΟΔΟΣ straße e\u0301 J\u030c",
    "日本語のテキスト 😀😀 text",
    "no\u00a0break\u2003em\x1cfile\x85next\x00nul",
    "<|endoftext|> said x<|endoftext|>y",
    "z" * 5_000,
]

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "content",
    "claim",
    "digest",
    "kept",
    "keep_id",
    "row_key",
    "node",
    "exception",
    "row",
    "key",
    "origin",
    "draw",
    "size",
    "copies",
    "score",
    "ids",
    "label",
    "_salt",
    "odd.name",
)


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Create a documents DataFrame that also includes the :data:`COLLIDING_COLUMN_NAMES` columns."""
    n = len(texts)
    columns = (
        range(n) if ids is None else ids,
        texts,
        langs or [None] * n,
        sources or [None] * n,
        [None] * n,
    )
    rows = [(*row, *COLLIDING_COLUMN_NAMES) for row in zip(*columns, strict=True)]
    return create_small_df(
        spark,
        rows,
        ", ".join(
            [
                SCHEMAS["documents"],
                *(f"`{name}` string" for name in COLLIDING_COLUMN_NAMES),
            ]
        ),
    )


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def evaluate_column(spark, texts, column):
    """Evaluate a column expression on each text and return the values in input order."""
    result = documents(spark, texts).select("doc_id", column.alias("value")).toArrow()
    return result.sort_by("doc_id")["value"].to_pylist()
