"""Schemas and readers for the corpus tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scorelab.llm.batches import configure_arrow_batch_size
from scorelab.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from :data:`SCHEMAS`, and configure the session's Arrow batch size for text."""
    configure_arrow_batch_size(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_vocabulary_file(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from a local folder (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, name).read_text(encoding="utf-8")
