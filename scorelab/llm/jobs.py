"""Jobs that run each corpus operator on the stored tables with production settings and return per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, size, when

from scorelab.llm.batches import little_endian, map_slices
from scorelab.llm.byte_bpe import ByteBpe
from scorelab.llm.exact_dedup import (
    find_duplicate_groups,
    text_length,
    remove_whitespace,
)
from scorelab.llm.language_id import LanguageProfiles
from scorelab.llm.licenses import LicenseScanner
from scorelab.llm.mixing import SourceMix
from scorelab.llm.quality import QualityClassifier
from scorelab.llm.simhash import SimHash
from scorelab.llm.tables import read_table
from scorelab.llm.token_files import TokenFiles
from scorelab.llm.url_filter import (
    DEFAULT_URL_RULES,
    SiteRule,
    UrlFilter,
    extract_host,
    extract_path,
)
from scorelab.llm.word_tokenizer import WordTokenizer
from scorelab.session import ensure_min_partitions
from scorelab.sources.outputs import JobOutput

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents when fitting the profiles."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    prediction = LanguageProfiles.fit(docs.filter(~is_held_out)).identify()
    predictions_df = ensure_min_partitions(docs).select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.margin",
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace. The longest is kept, with ties broken by smallest id."""
    groups_df = find_duplicate_groups(
        read_table(spark, data_dir, "documents"), remove_whitespace(), text_length()
    )
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    budget: float = MIX_BUDGET,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Mix the sources according to their weights and report the number of words taken from each document."""
    decisions_df = SourceMix.plan(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, budget, max_epochs
    ).decisions()
    return decisions_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and the decoded bytes."""
    tokenizer = ByteBpe.load(BYTE_VOCABULARY, tokenizer_dir)
    return tokenizer.round_trip(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "length(id_bytes) DIV 4 AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def write_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to ``<output_dir>/tokens``, then read them back and summarise each document."""
    tokenizer = WordTokenizer.load(WORD_VOCABULARY, END_OF_DOCUMENT, tokenizer_dir)
    files = TokenFiles(spark, str(JobOutput(spark, output_dir).location / "tokens"))
    files.write(
        ensure_min_partitions(read_table(spark, data_dir, "documents")).select(
            "doc_id", tokenizer.ids().alias("ids")
        )
    )
    return files.read().select(
        "doc_id",
        "start",
        size("ids").cast("bigint").alias("n_tokens"),
        crc32(map_slices(little_endian, "binary", "ids")).alias("ids_crc32"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes.

    ``n_base``, ``base_labels``, ``first_word`` and ``last_word`` describe exact phrase matches. ``score`` is 1 if any
    phrase matches, otherwise the highest containment among the template matches, or 0 if there are none.
    """
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", LicenseScanner.for_corpus(docs).scan().alias("scan")
    ).selectExpr(
        "doc_id",
        "scan.n_words",
        "bigint(size(scan.phrases)) AS n_base",
        "array_min(scan.phrases.first_word) AS first_word",
        "array_max(scan.phrases.first_word) AS last_word",
        "array_join(sort_array(array_distinct(scan.phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(scan.phrases.label, scan.matches.label)), ',') AS labels",
        "IF(size(scan.phrases) > 0, 1d, coalesce(array_max(scan.matches.containment), 0d)) AS score",
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = settings.groups(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a blocklist ``glob``."""
    decision = UrlFilter([*SITE_RULES, *DEFAULT_URL_RULES]).judge()
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        when(~decision["is_glob"], decision["rule"]).alias("rule"),
        decision["verdict"].alias("verdict"),
        when(decision["is_glob"], decision["rule"]).alias("glob"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels when training the classifier."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    is_held_out = _is_in_fold(1, of=3)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    score = QualityClassifier.fit(docs, labels_df).score()
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _is_in_fold(number: int, of: int) -> Column:
    """Check whether a document is in the given fold; false for null ids. Uses CRC32 so any tool can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(number)
