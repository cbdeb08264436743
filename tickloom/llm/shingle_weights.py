"""Corpus-wide TF-IDF weights for word shingles, and the sketches built from them.

Distinct texts are hash-partitioned into blocks. Each block counts its shingles and sends the packed
counts to the task that owns their hash range. Totals return along the same route. Document
frequencies therefore cover every text, and even the most frequent shingle has one entry per block.

With very many blocks, the packet for each shard would hold a single shingle. Counts are then
shuffled in several stages, as in a butterfly all-reduce, with partial aggregation at each stage. No
task sends or receives more than ``fan_out`` packets.
"""

from __future__ import annotations

import hashlib
import itertools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    offsets_to_row_indices,
    pack_rows,
    run_offsets,
    unpack_rows,
)
from tickloom.llm.text import batch_by_bytes, hash_shingles, words
from tickloom.llm.weighted_sets import (
    ELEMENT_DTYPE,
    MEASURES,
    ConsistentSampler,
    parity_bitmap,
)

# Weights are stored in single precision, so threshold comparisons allow for rounding error.
ROUNDING_TOLERANCE = 1e-6

_DIGEST_BYTES = 16
_SKETCH_TYPE = pa.struct(
    {
        "weight": pa.float64(),
        "shared_weight": pa.float64(),
        "buckets": pa.list_(pa.int64()),
        "lightest": pa.float32(),
        "prefix": pa.list_(pa.int64()),
        "remaining": pa.list_(pa.float32()),
    }
)
_PROFILE_ARROW_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "elements": pa.binary(),
        "parities": pa.list_(pa.int64()),
        "rarity": pa.float64(),
        "sketches": pa.list_(_SKETCH_TYPE),
    }
)
_PROFILE_SCHEMA = """
    node binary, elements binary, parities array<bigint>, rarity double,
    sketches array<struct<
        weight double, shared_weight double, buckets array<bigint>, lightest float,
        prefix array<bigint>, remaining array<float>>>"""
_COUNT_SCHEMA = "sender bigint, receiver bigint, hashes binary, counts binary"
_TOTAL_SCHEMA = "sender bigint, hashes binary, totals binary"


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair of similarity ``s`` shares no band with probability ``(1 - s ** band_samples) ** bands``,
    which is 1 in 20,000 at the default threshold. ``block_bytes`` of text are processed at a time.
    Counting takes one shuffle stage for up to ``fan_out`` blocks, two for up to its square, and so
    on. Neither ``block_bytes`` nor ``fan_out`` affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_samples: int = 5
    block_bytes: int = 6 << 20
    fan_out: int = 1 << 14

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.band_samples, self.block_bytes) < 1:
            raise ValueError("sizes must be positive")
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")


def text_digest(text: Column) -> Column:
    """Return a truncated SHA-256 digest that identifies a text and its exact duplicates."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * _DIGEST_BYTES))


def _build_postings(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted shingle hashes and postings (shingle index, text index, count)."""
    batches = [
        hash_shingles(*words(batch.to_pylist()), shingle_size)
        for batch in batch_by_bytes(texts)
    ]
    hashes = np.concatenate([hashes for hashes, _ in batches])
    lengths = np.concatenate([np.diff(offsets) for _, offsets in batches])
    order = np.argsort(hashes)
    hashes = hashes[order]
    hash_runs = run_offsets(hashes)
    keys = (
        offsets_to_row_indices(hash_runs) << 32
        | np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[order]
    )
    keys.sort()
    key_runs = run_offsets(keys)
    keys = keys[key_runs[:-1]]
    return hashes[hash_runs[:-1]], keys >> 32, keys.astype(np.int32), np.diff(key_runs)


class ShuffleStage(NamedTuple):
    """A routing stage that narrows each hash's destination to ``left`` of the ``shards``."""

    shards: int
    left: int

    def packets(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition sorted hashes and their counts into one packet per receiver."""
        shard = (hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        receiver = shard.astype(np.int64) // self.left * self.left + sender % self.left
        offsets = run_offsets(receiver)
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, sender),
                "receiver": receiver[offsets[:-1]],
                "hashes": pack_rows(hashes, offsets),
                "counts": pack_rows(counts.astype(np.float32), offsets),
            }
        )


def plan_shuffle_stages(num_blocks: int, fan_out: int) -> list[ShuffleStage]:
    """Plan the fewest shuffle stages needed to aggregate each hash's counts across all blocks."""
    num_stages = next(n for n in itertools.count(1) if fan_out**n >= num_blocks)
    radix = next(n for n in itertools.count(1) if n**num_stages >= num_blocks)
    return [
        ShuffleStage(radix**num_stages, radix**n) for n in reversed(range(num_stages))
    ]


def _count_block_shingles(
    block: pa.Table, shingle_size: int, stage: ShuffleStage
) -> pa.Table:
    """Return each shingle's document frequency within a block, as packets for ``stage``."""
    hashes, shingle_idx, _, _ = _build_postings(
        block["text"].combine_chunks(), shingle_size
    )
    return stage.packets(block["block"][0].as_py(), hashes, np.bincount(shingle_idx))


def _sum_counts(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packets' sorted distinct hashes, their summed counts and the inverse indices."""
    hashes, inverse = np.unique(
        unpack_rows(packets["hashes"], np.uint64)[0], return_inverse=True
    )
    return (
        hashes,
        np.bincount(inverse, unpack_rows(packets["counts"], np.float32)[0]),
        inverse,
    )


def _forward_counts(packets: pa.Table, stage: ShuffleStage) -> pa.Table:
    hashes, sums, _ = _sum_counts(packets)
    return stage.packets(packets["receiver"][0].as_py(), hashes, sums)


def _apply_totals(
    hashes: np.ndarray, counts: np.ndarray, totals: pa.Table
) -> np.ndarray:
    """Return the counts of sorted hashes, replaced by corpus-wide ``totals`` where available."""
    updated_counts = counts.astype(np.float64)
    indices = np.searchsorted(hashes, unpack_rows(totals["hashes"], np.uint64)[0])
    updated_counts[indices] = unpack_rows(totals["totals"], np.float32)[0]
    return updated_counts


def _totals_by_sender(packets: pa.Table, from_further_on: pa.Table | None) -> pa.Table:
    """For each sender, return the totals of its shingles that also occur in other blocks."""
    hashes, totals, inverse = _sum_counts(packets)
    if from_further_on is not None:
        totals = _apply_totals(hashes, totals, from_further_on)
    counts, offsets = unpack_rows(packets["counts"], np.float32)
    shared_idx = np.flatnonzero(totals[inverse] > counts)
    shared_offsets = np.searchsorted(shared_idx, offsets)
    columns = {
        "sender": packets["sender"],
        "hashes": pack_rows(hashes[inverse[shared_idx]], shared_offsets),
        "totals": pack_rows(
            totals[inverse[shared_idx]].astype(np.float32), shared_offsets
        ),
    }
    return pa.table(columns).filter(np.diff(shared_offsets) > 0)


def _aggregate_corpus_totals(
    packets: DataFrame, stages: list[ShuffleStage]
) -> DataFrame:
    """Aggregate packets through the remaining ``stages`` and route totals back to the senders."""
    by_receiver = packets.groupBy("receiver")
    if not stages:
        return by_receiver.applyInArrow(
            lambda group: _totals_by_sender(group, None), _TOTAL_SCHEMA
        )
    forwarded = by_receiver.applyInArrow(
        lambda group: _forward_counts(group, stages[0]), _COUNT_SCHEMA
    )
    downstream_totals = _aggregate_corpus_totals(forwarded, stages[1:]).groupBy(
        "sender"
    )
    return by_receiver.cogroup(downstream_totals).applyInArrow(
        _totals_by_sender, _TOTAL_SCHEMA
    )


def _select_prefix(
    rarest_first: np.ndarray, measure: str, min_overlap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the rarest shingles whose suffix weight meets ``min_overlap``, for prefix filtering."""
    suffix_weights = np.cumsum(rarest_first[measure][::-1], dtype=np.float64)[::-1]
    in_prefix = suffix_weights >= min_overlap
    # Use separate keys per measure so that weights within a bucket are comparable.
    keys = rarest_first["shingle"][in_prefix].view(np.int64) ^ MEASURES.index(measure)
    return keys, suffix_weights[in_prefix].astype(np.float32)


def _build_profiles(
    block: pa.Table, totals: pa.Table, num_rows: int, settings: MinHashSettings
) -> pa.Table:
    texts = block["text"].combine_chunks()
    hashes, shingle_idx, text_idx, counts = _build_postings(
        texts, settings.shingle_words
    )
    doc_freqs = _apply_totals(hashes, np.bincount(shingle_idx), totals)

    weights = counts * (1 + np.log((1 + num_rows) / (1 + doc_freqs)))[shingle_idx]
    is_shared = (doc_freqs > 1)[shingle_idx]
    total_weight, shared_weight = (
        np.column_stack(
            [
                np.bincount(text_idx, values * mask, len(texts))
                for values in (weights, counts)
            ]
        )
        for mask in (1, is_shared)
    )
    min_overlap = (settings.threshold - ROUNDING_TOLERANCE) * total_weight
    selected = np.flatnonzero(
        is_shared & (shared_weight >= min_overlap).any(axis=1)[text_idx]
    )
    selected = selected[np.argsort(text_idx[selected], kind="stable")]
    elements = np.empty(len(selected), ELEMENT_DTYPE)
    elements["shingle"], elements["weight"] = (
        hashes[shingle_idx[selected]],
        weights[selected],
    )
    elements["count"] = counts[selected]

    sampler = ConsistentSampler(settings.bands * settings.band_samples)
    offsets = run_offsets(text_idx[selected])
    profiles = []
    for row, start, end in zip(
        text_idx[selected[offsets[:-1]]], offsets[:-1], offsets[1:], strict=True
    ):
        node = hashlib.sha256(texts[row].as_buffer()).digest()[:_DIGEST_BYTES]
        all_elements = shared = elements[start:end]
        if (unique_weight := total_weight[row] - shared_weight[row]).all():
            # Shingles unique to this text can never match, so collapse them into one element.
            all_elements = np.append(
                shared,
                np.array((int.from_bytes(node[:8]), *unique_weight), ELEMENT_DTYPE),
            )
        bands = sampler(all_elements, MEASURES).reshape(
            len(MEASURES), settings.bands, -1
        )
        buckets = bands.sum(axis=2).view(np.int64)
        rarest_first = shared[
            np.argsort(doc_freqs[shingle_idx[selected[start:end]]], kind="stable")
        ]
        sketches = []
        for i, measure in enumerate(MEASURES):
            min_weight = (shared[measure] / shared["count"]).min()
            prefix = _select_prefix(rarest_first, measure, min_overlap[row, i])
            sketches.append(
                (
                    total_weight[row, i],
                    shared_weight[row, i],
                    buckets[i],
                    min_weight,
                    *prefix,
                )
            )
        tfidf_sum, num_shingles = total_weight[row]
        record = (
            node,
            shared.tobytes(),
            parity_bitmap(shared, int(num_shingles)),
            tfidf_sum / num_shingles,
            sketches,
        )
        profiles.append(dict(zip(_PROFILE_ARROW_SCHEMA.names, record, strict=True)))
    return pa.Table.from_pylist(profiles, _PROFILE_ARROW_SCHEMA)


def shingle_profiles(
    texts: DataFrame, num_rows: int, total_bytes: int, settings: MinHashSettings
) -> DataFrame:
    """Build a profile of each distinct ``text`` with enough shared weight to have a near duplicate.

    A shingle's weight is ``count * (1 + ln((1 + num_rows) / (1 + distinct texts containing it)))``.
    ``elements`` holds the shingles shared with other texts, ``parities`` is their parity bitmap,
    and ``rarity`` is the mean weight per occurrence. There are two ``sketches``: one weighted by
    TF-IDF and one by raw counts. Each has LSH ``buckets`` (one per band) and the minimum weight per
    occurrence (``lightest``). Its ``prefix`` lists the rarest elements, at least one of which any
    near duplicate must contain, and ``remaining`` holds their suffix weights.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, -(-total_bytes // settings.block_bytes))
    # collect_set deduplicates before the shuffle, and each block's distinct texts are bounded.
    blocks = (
        texts.groupBy(F.pmod(F.xxhash64("text"), F.lit(num_blocks)).alias("block"))
        .agg(F.collect_set("text").alias("texts"))
        .select("block", F.explode("texts").alias("text"))
        .groupBy("block")
    )
    first_stage, *remaining_stages = plan_shuffle_stages(num_blocks, settings.fan_out)
    packets = blocks.applyInArrow(
        lambda block: _count_block_shingles(block, settings.shingle_words, first_stage),
        _COUNT_SCHEMA,
    )
    return blocks.cogroup(
        _aggregate_corpus_totals(packets, remaining_stages).groupBy("sender")
    ).applyInArrow(
        lambda block, totals: _build_profiles(block, totals, num_rows, settings),
        _PROFILE_SCHEMA,
    )
