"""From raw documents to token ids: identify languages, deduplicate, mix the sources and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones, and each returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from scorelab.llm.batches import configure_arrow_batch_size
from scorelab.llm.byte_bpe import ByteBpe
from scorelab.llm.exact_dedup import (
    drop_exact_duplicates,
    text_length,
    remove_whitespace,
)
from scorelab.llm.jobs import BYTE_VOCABULARY, MAX_EPOCHS, MIX_BUDGET, SOURCE_WEIGHTS
from scorelab.llm.language_id import LanguageProfiles, filter_by_language
from scorelab.llm.mixing import SourceMix
from scorelab.llm.simhash import SimHash
from scorelab.llm.tables import read_table
from scorelab.session import build_session, ensure_min_partitions
from scorelab.sources.outputs import JobOutput


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the ``lang`` column.

    A document's own ``lang`` may be null; it is classified by its text alone.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(ensure_min_partitions(docs), LanguageProfiles.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    configure_arrow_batch_size(spark)
    return drop_exact_duplicates(docs, remove_whitespace(), text_length())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id (nulls last) in each connected component of SimHash matches."""
    configure_arrow_batch_size(spark)
    return SimHash().drop_near_duplicates(ensure_min_partitions(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Repeated documents keep their id."""
    return SourceMix.plan(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, byte-level BPE ``ids`` and ``n_tokens``. A null text has no tokens."""
    configure_arrow_batch_size(spark)
    return (
        ByteBpe.load(BYTE_VOCABULARY)
        .encode(ensure_min_partitions(docs))
        .selectExpr("*", "bigint(size(ids)) AS n_tokens")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` in ``sf_dir``, and return the last stage's result.

    Each stage writes a Parquet table named after it to ``output_dir``, which the next stage reads. An interrupted run
    resumes from its first incomplete stage when given the same directory. Reusing a directory with different input
    file names raises :class:`ValueError`.
    """
    output = JobOutput(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    _claim_output_dir(output, docs)
    for name, stage in STAGES:
        table = output.table(name)
        if not table.exists():
            table.write(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def _claim_output_dir(output: JobOutput, docs: DataFrame) -> None:
    """Record or verify a hash of the input file names, so that a run never resumes from another corpus's output."""
    file_names_hash = hashlib.sha256(
        "\n".join(sorted(docs.inputFiles())).encode()
    ).hexdigest()
    existing_report = output.read_report("input")
    if existing_report is None:
        output.report("input", file_names_sha256=file_names_hash)
    elif existing_report["file_names_sha256"] != file_names_hash:
        raise ValueError(
            f"{output.location} holds the stages of other input files; choose a new folder"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir",
        help="folder for the result of each stage; name it again to resume",
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
