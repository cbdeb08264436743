"""Queries that run each operator on a full corpus, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe
from tickloom.llm.corpus import get_default_tokenizer_path, in_fold, read_table
from tickloom.llm.decontamination import prepare_benchmark_items, find_leaks
from tickloom.llm.embedding_dedup import cluster_embeddings
from tickloom.llm.language import fit_language_model, identify_language
from tickloom.llm.minhash import cluster_near_duplicates
from tickloom.llm.pii import find_pii, fit_pii_model
from tickloom.llm.pii_examples import generate_pii_examples
from tickloom.llm.pii_patterns import PATTERN_KINDS
from tickloom.llm.quality import fit_quality_model, score_quality
from tickloom.llm.toxicity import Lexicon, fit_lexicon, score_toxicity


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(docs, get_default_tokenizer_path(), round_trip=True)
    return bpe.with_digests(encoded).drop("token_ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    model = fit_pii_model(generate_pii_examples(spark))
    return find_pii(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component at a cosine threshold of 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and report their best match scores."""
    items = prepare_benchmark_items(read_table(spark, data_dir, "benchmark"))
    return find_leaks(read_table(spark, data_dir, "documents"), items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            F.coalesce(F.array_max(f"leaks.{metric}"), F.lit(0.0)).alias(metric)
            for metric in ("score", "question_overlap", "answer_overlap")
        ),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    return identify_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit a toxicity lexicon on the corpus labels, holding out 20% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return fit_lexicon(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from lexicon training."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = corpus_lexicon(spark, data_dir)
    return _predictions(
        score_toxicity(docs, lexicon), in_fold(0, 5), F.col("toxicity.score"), 0.5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(
        score_quality(docs, model), held_out, F.col("quality_score"), 0.7
    )


def _predictions(
    scored: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )
