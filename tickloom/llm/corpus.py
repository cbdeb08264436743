"""Helpers for reading a corpus: a directory with one Parquet table per type of training data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns that the queries require in each table. Extra columns are allowed.
COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "pages": ("page_id", "url"),
}
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table and check that the required ones are present."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if missing := [column for column in COLUMNS[name] if column not in table.columns]:
        raise ValueError(f"{name} in {data_dir} has no {', '.join(missing)}")
    return table


def get_default_tokenizer_path() -> str:
    """Return the path under ``TOKENIZER_DIR`` of the tokenizer used by the queries."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
