"""Corpus pipeline: toxicity filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the corpus directory.
Run ``spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``, or call ``run``.

Every stage processes text without truncation and returns an empty DataFrame for empty input.
Duplicate rows are treated identically, except that deduplication keeps only one. Extra columns,
regardless of name or null values, pass through unchanged in every stage except tokenization.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import bpe
from tickloom.llm.corpus import get_default_tokenizer_path, read_table
from tickloom.llm.decontamination import prepare_benchmark_items, drop_contaminated
from tickloom.llm.minhash import drop_near_duplicates
from tickloom.llm.pii import fit_pii_model, redact_pii
from tickloom.llm.pii_examples import generate_pii_examples
from tickloom.llm.queries import corpus_lexicon
from tickloom.llm.toxicity import drop_toxic
from tickloom.session import get_session, new_workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from corpus labels. Keep null and empty text."""
    return drop_toxic(docs, corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the corpus benchmark. Keep null and empty text."""
    return drop_contaminated(
        docs, prepare_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars`` if present. Null text stays null."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return redact_pii(
        docs, fit_pii_model(generate_pii_examples(spark)), length_col=length_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as packed ``token_ids`` with audit digests. Null text yields no tokens."""
    return bpe.with_digests(
        bpe.encode(docs, get_default_tokenizer_path(), round_trip=True)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each output to the shared workspace as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = new_workspace(spark)
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{workspace}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{workspace}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.corpus_dir).write.parquet(
        arguments.output_dir
    )
