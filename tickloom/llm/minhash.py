"""Detect near-duplicate texts with weighted MinHash.

Texts whose consistent weighted samples match across a whole band share an LSH bucket, and are
linked if their weighted Jaccard similarity reaches the threshold. The clusters are the same as if
every pair in every bucket were verified, without enumerating all those pairs. Each text is first
compared with one leader, which resolves a group of duplicates in a linear number of comparisons.
Only texts left outside their bucket's largest group are then compared with the rest, in tiles of
bounded size. Buckets that are still oversized are first regrouped by their texts' rarest shingles
(prefix filtering), and small bitmaps prune most remaining pairs. Neither filter drops a true match.

TF-IDF weighting matches texts that differ only in boilerplate. However, it also downweights content
shared by many near duplicates, which would let each copy's edits dominate. To prevent this, the
average weight of the shingles that differ is capped at that of the shared shingles, so similarity
is never lower than the count-based similarity, regardless of the rest of the corpus. Samples are
drawn for both measures.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.grouping import assign_duplicate_clusters, replicate_to_tiles
from tickloom.llm.shingle_weights import (
    ROUNDING_TOLERANCE,
    MinHashSettings,
    shingle_profiles,
    text_digest,
)
from tickloom.llm.text import sanitize_text
from tickloom.llm.weighted_sets import MEASURES, weighted_jaccard
from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint

_TILE_ROWS = 1024
_CROWDED = 256
_WEIGHT_COLUMNS = ("weight", "shared_weight", "lightest")


def _compute_similarity(one: bytes, other: bytes, total_weights: list[float]) -> float:
    totals_by_measure = zip(total_weights, MEASURES, strict=True)
    return max(
        weighted_jaccard(one, other, total, measure)
        for total, measure in totals_by_measure
    )


def _compute_similarities(
    ones: pa.Array, others: pa.Array, weights: pa.Array
) -> pa.Array:
    pairs = zip(ones, others, weights.to_pylist(), strict=True)
    similarities = [
        _compute_similarity(a.as_py(), b.as_py(), totals) for a, b, totals in pairs
    ]
    return pa.array(similarities, pa.float64())


def _verify_candidate_pairs(
    pairs: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``pairs`` (node, other) whose similarity reaches ``threshold``.

    The ``other`` join key is skewed because a leader appears in many pairs. It is joined last, when
    the rows are wide enough for adaptive query execution to detect and split the skewed partitions.
    """
    features = profiles.select(
        "node", "elements", F.col("sketches.weight").alias("weights")
    )
    similarity_udf = F.arrow_udf(_compute_similarities, "double").asNondeterministic()
    total_weights = F.zip_with(
        "weights", "other_weights", lambda one, other: one + other
    )
    return checkpoint(
        pairs.join(features, "node")
        .join(features.toDF("other", "other_elements", "other_weights"), "other")
        .withColumn(
            "similarity", similarity_udf("elements", "other_elements", total_weights)
        )
        .filter(F.col("similarity") >= threshold - ROUNDING_TOLERANCE)
        .select("node", "other"),
        release_shuffles=True,
    )


def _max_match_weight(max_overlap_col: str, threshold: float) -> Column:
    """Return an upper bound on a matching text's weight, given the maximum intersection weight."""
    max_total_weight = F.col(max_overlap_col) * (
        1 + 1 / (threshold - 2 * ROUNDING_TOLERANCE)
    )
    return (max_total_weight - F.col("weight")).alias("reach")


def _filter_by_weight_bound(members: DataFrame) -> DataFrame:
    """Keep members whose weight bounds allow a match in their bucket, and add its ``size``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("weight").alias("least_weight"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("size"),
    )
    return checkpoint(
        members.join(lookup_table(bucket_stats.filter("size > 1")), "bucket")
        .filter("reach >= least_weight AND weight <= most_reach")
        .drop("least_weight", "most_reach"),
        release_shuffles=True,
    )


def _assign_lsh_buckets(profiles: DataFrame, threshold: float) -> DataFrame:
    """Assign each text to one LSH bucket per band, then filter by weight bound."""
    max_weight = _max_match_weight("shared_weight", threshold)
    sketches = profiles.select("node", "rarity", F.inline("sketches"))
    projected = checkpoint(
        sketches.select("node", *_WEIGHT_COLUMNS, max_weight, "rarity", "buckets")
    )
    return _filter_by_weight_bound(
        projected.withColumn("bucket", F.explode("buckets")).drop("buckets")
    )


def _with_leaders(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the top-ranked leader (``other``) of its buckets, omitting self-pairs.

    Leaders are ranked by largest total bucket size, then by most common shingles. This favors the
    original text over its edited copies.
    """
    total_size = F.sum("size").over(Window.partitionBy("node"))
    ranked = members.select(
        "bucket", F.struct(-total_size, "rarity", "node").alias("rank")
    )
    leaders = ranked.groupBy("bucket").agg(F.min("rank").alias("leader"))
    return (
        members.join(lookup_table(leaders), "bucket")
        .groupBy("node")
        .agg(F.min("leader")["node"].alias("other"))
        .filter("node <> other")
    )


def _assign_prefix_buckets(
    nodes: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Assign ``nodes`` (node, home) to one bucket for each of their rarest shingles.

    Two similar texts both fall in the bucket of their rarest shared shingle (Bayardo et al., 2007).
    """
    prefix_entries = F.inline(
        F.arrays_zip(F.col("prefix").alias("bucket"), "remaining")
    )
    sketches = nodes.join(profiles, "node").select("node", "home", F.inline("sketches"))
    members = sketches.select("node", "home", *_WEIGHT_COLUMNS, prefix_entries)
    max_weight = _max_match_weight("remaining", threshold)
    projected = checkpoint(
        members.select("bucket", "node", *_WEIGHT_COLUMNS, max_weight, "home")
    )
    return _filter_by_weight_bound(projected).drop("size")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that contain more than one leader group (``home``).

    Members outside their bucket's largest group are flagged as ``stray``.
    """
    mixed_buckets = (
        members.groupBy("bucket", "home")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "home")).alias("main"), F.sum("count").alias("size")
        )
        .filter("size > main.count")
    )
    joined = members.join(lookup_table(mixed_buckets), "bucket")
    return checkpoint(
        joined.withColumn("stray", F.expr("home <> main.home")).drop("main")
    )


def _find_remaining_candidates(
    members: DataFrame, leader_matches: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different leader groups.

    ``leeway`` is the maximum number of element occurrences a pair can differ in and still match.
    """
    mixed_members = _filter_mixed_buckets(
        members.join(lookup_table(leader_matches), "node", "left").select(
            "bucket",
            "node",
            *_WEIGHT_COLUMNS,
            "reach",
            F.coalesce("other", "node").alias("home"),
        )
    )
    is_oversized = F.col("size") > _CROWDED
    if not mixed_members.filter(is_oversized).isEmpty():
        to_regroup = (
            mixed_members.filter(is_oversized).select("node", "home").distinct()
        )
        regrouped = _filter_mixed_buckets(
            _assign_prefix_buckets(to_regroup, profiles, threshold)
        )
        mixed_members = mixed_members.filter(~is_oversized).unionByName(regrouped)
    tiles = replicate_to_tiles(
        mixed_members.drop("size"), "bucket", "stray", _TILE_ROWS
    )
    min_overlap = F.expr("a.weight + b.weight") / (
        1 + 1 / (threshold - 2 * ROUNDING_TOLERANCE)
    )
    slack = F.expr("a.shared_weight + b.shared_weight") - 2 * min_overlap
    return (
        tiles.filter("chunk = low")
        .alias("a")
        .join(tiles.filter("chunk = high").alias("b"), ["bucket", "low", "high"])
        .filter("a.home <> b.home AND a.weight <= b.reach AND b.weight <= a.reach")
        .groupBy(
            F.least("a.node", "b.node").alias("node"),
            F.greatest("a.node", "b.node").alias("other"),
        )
        .agg(F.ceil(F.max(slack / F.least("a.lightest", "b.lightest"))).alias("leeway"))
    )


def _filter_by_bitmap(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Prune ``pairs`` using parity bitmaps, which are much smaller than the full element sets."""
    bitmaps = profiles.select("node", "parities")
    bit_diffs = F.zip_with(
        "parities", "other_parities", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_dist = F.aggregate(bit_diffs, F.lit(0), lambda acc, x: acc + x)
    return checkpoint(
        pairs.join(bitmaps, "node")
        .join(bitmaps.toDF("other", "other_parities"), "other")
        .filter(
            (F.size("parities") != F.size("other_parities"))
            | (hamming_dist <= F.col("leeway"))
        )
        .select("node", "other"),
        release_shuffles=True,
    )


def _cluster_texts(
    rows: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``rows`` (id, text), returning each row's node and the nodes in multi-row clusters."""
    digests = checkpoint(
        rows.select(
            "id",
            text_digest("text").alias("node"),
            F.octet_length("text").alias("bytes"),
        )
    )
    num_rows, total_bytes = digests.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    profiles = checkpoint(
        shingle_profiles(rows.select("text"), num_rows, total_bytes, settings),
        release_shuffles=True,
    )
    members = _assign_lsh_buckets(profiles, settings.threshold)
    leader_matches = _verify_candidate_pairs(
        _with_leaders(members), profiles, settings.threshold
    )
    candidates = _find_remaining_candidates(
        members, leader_matches, profiles, settings.threshold
    )
    other_matches = _verify_candidate_pairs(
        _filter_by_bitmap(candidates, profiles), profiles, settings.threshold
    )

    representative = F.min(F.struct(F.isnull("id"), "id", "count"))
    nodes = (
        digests.groupBy("node", "id")
        .count()
        .groupBy("node")
        .agg(
            representative["id"].alias("first_id"),
            (representative["count"] > 1).alias("first_repeats"),
            F.sum("count").alias("copies"),
        )
    )
    return digests, assign_duplicate_clusters(
        nodes, leader_matches.union(other_matches)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return each row's id with the ``class_id`` and ``class_size`` of its near-duplicate cluster.

    ``class_id`` is the minimum id in the cluster (nulls last), and rows with that id are marked
    ``kept``. Matching ignores case and punctuation. A text with fewer than five words is a single
    shingle. Texts with no words match only exact duplicates, with null and empty treated as equal.
    Duplicate rows each get a result, and other columns are dropped.
    """
    rows = docs.select(F.col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    digests, clusters = _cluster_texts(rows, settings)
    cluster_lookup = lookup_table(clusters.select("node", "class_id", "class_size"))
    cluster_id = F.coalesce("class_id", "id")
    return digests.join(cluster_lookup, "node", "left").select(
        F.col("id").alias(id_col),
        cluster_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        cluster_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Keep exactly one row, unchanged, from each cluster found by ``cluster_near_duplicates``.

    The row with the minimum id is kept. Ties are broken arbitrarily.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        sanitize_text(text_col).alias("text"),
    )
    _, clusters = _cluster_texts(rows.drop("row"), settings)
    cluster_lookup = lookup_table(
        clusters.selectExpr(
            "node", "class_id", "node = class_node AS stays", "first_repeats"
        )
    )
    deduped = (
        rows.select("row", "id", text_digest("text").alias("node"))
        .join(cluster_lookup, "node", "left")
        .filter("stays IS NULL OR (stays AND id <=> class_id)")
    )
    is_tied = F.expr("(stays AND first_repeats) IS TRUE")
    if not cluster_lookup.filter(is_tied).isEmpty():
        deduped = deduped.filter(~is_tied).union(
            deduped.filter(is_tied).dropDuplicates(["node"])
        )
    return deduped.select("row.*")
