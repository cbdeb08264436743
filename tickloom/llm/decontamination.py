"""Detect benchmark items that have leaked into training texts.

Benchmark items are stored in a BM25 inverted index, with long items split into chunks (pieces).
Each training text is split into overlapping passages, so that any chunk fits entirely within one
passage, and each passage is used as a query. Block-max WAND retrieves all chunks that reach a given
fraction of their maximum score. A retrieved item is flagged as leaked based on the word n-gram
overlap between the text and the item's question and answer or, for long items, a retrieved chunk.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tickloom.llm.text import map_batches, hash_shingles, sanitize_text, words
from tickloom.llm.wand import BlockMaxIndex
from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint

_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and leak detection.

    Items are split into chunks of up to ``piece_words`` words. A chunk is retrieved if its BM25
    score for a passage is at least ``min_score`` times its score for its own text.

    An item has leaked if its question and answer both have an n-gram overlap of at least
    ``min_overlap`` with the text, or if the question overlap reaches ``question_alone``. A
    multi-chunk item has also leaked if the overlap of any chunk reaches ``piece_alone``.

    Items and chunks shorter than ``min_words`` are ignored because they can match by chance.
    ``shard_words`` is the target number of words per index shard.
    """

    piece_words: int = 64
    min_score: float = 0.6
    k1: float = 1.2
    b: float = 0.75
    ngram_words: int = 3
    min_overlap: float = 0.5
    question_alone: float = 0.8
    min_words: int = 5
    shard_words: int = 500_000
    piece_alone: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_score < 1:
            raise ValueError("min_score must lie between 0 and 1")
        if (
            min(self.piece_words, self.ngram_words, self.min_words, self.shard_words)
            < 1
        ):
            raise ValueError("numbers of words must be positive")


def prepare_benchmark_items(
    benchmark: DataFrame,
    id_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Return each ``item_id`` with the word hashes of its ``question`` and ``answer``.

    If no answer column is given, the last quarter of an item's words is used as the answer, as in a
    completion task.
    """

    def hash_words(texts: pa.Array) -> pa.Array:
        hashes, offsets = words(texts.to_pylist())
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    items = benchmark.select(
        F.col(id_col).alias("item_id"),
        *(
            map_batches(
                sanitize_text(column), lambda: hash_words, "array<bigint>"
            ).alias(name)
            for name, column in (("question", question_col), ("answer", answer_col))
            if column
        ),
    )
    if answer_col:
        return items
    answer_len = (F.size("question") / 4).cast("int")
    question_len = F.size("question") - answer_len
    return items.select(
        "item_id",
        F.slice("question", 1, question_len).alias("question"),
        F.slice("question", question_len + 1, answer_len).alias("answer"),
    )


def _build_postings(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Compute the BM25 ``impact`` of each term in each chunk, using statistics over all chunks."""
    num_chunks = F.ceil(F.col("words") / settings.piece_words)
    term_counts = (
        items.select("key", "words", F.posexplode(F.concat("question", "answer")))
        .groupBy(
            "key",
            F.floor(F.col("pos") * num_chunks / F.col("words")).alias("piece"),
            (F.col("words") / num_chunks).alias("length"),
            F.col("col").alias("term"),
        )
        .count()
    )
    total_chunks, total_words = items.agg(F.sum(num_chunks), F.sum("words")).first()
    doc_freqs = term_counts.groupBy("term").agg(F.count("*").alias("frequency"))
    idf = F.log1p(
        (total_chunks - F.col("frequency") + 0.5) / (F.col("frequency") + 0.5)
    )
    relative_length = F.col("length") * (total_chunks / total_words)
    saturation = F.col("count") + settings.k1 * (
        1 - settings.b + settings.b * relative_length
    )
    impact = idf * F.col("count") * (settings.k1 + 1) / saturation
    return term_counts.join(lookup_table(doc_freqs), "term").select(
        "key", "piece", "term", impact.alias("impact")
    )


class _ShardSearcher:
    """Searches batches of texts for the benchmark items in one shard."""

    def __init__(self, shard: dict, settings: LeakSettings) -> None:
        self._index = BlockMaxIndex(*shard["index"])
        self._vocabulary = pd.Index(shard["vocabulary"])
        self._items = shard["items"]
        self._item_of = shard["item_of"]
        self._piece_of = shard["piece_of"]
        self._settings = settings
        fields = [
            self._items.field("item_id"),
            *((name, pa.float64()) for name in _LEAK_METRICS),
        ]
        self._result_type = pa.list_(pa.struct(fields))

    @staticmethod
    def build(items: pa.Table, postings: pd.DataFrame, settings: LeakSettings) -> dict:
        """Build the shard data that each task uses to initialize its searcher."""
        postings["most"] = postings.groupby(["key", "piece"])["impact"].transform("sum")
        # Put chunks of similar total impact in the same block to keep block-max bounds tight.
        entry_ids = postings.groupby(["most", "key", "piece"]).ngroup().to_numpy()
        term_ids, vocabulary = pd.factorize(postings["term"].to_numpy().view(np.uint64))
        normalized_impacts = (postings["impact"] / postings["most"]).to_numpy()
        entry_to_item, entry_to_chunk = np.empty((2, entry_ids.max() + 1), np.int64)
        entry_to_item[entry_ids] = pd.Index(items["key"].to_numpy()).get_indexer(
            postings["key"]
        )
        entry_to_chunk[entry_ids] = postings["piece"]
        index = BlockMaxIndex.build(
            entry_ids, term_ids, normalized_impacts, settings.min_score / 2
        )
        return {
            "index": tuple(index),
            "vocabulary": vocabulary,
            "items": items,
            "item_of": entry_to_item,
            "piece_of": entry_to_chunk,
        }

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, dict]]:
        """Return each retrieved chunk's best passage score, keyed by text, item and chunk."""
        stride = self._settings.piece_words
        passage_counts = np.maximum(-(-np.diff(offsets) // stride) - 1, 1)
        text_indices = offsets_to_row_indices(lengths_to_offsets(passage_counts))
        starts = offsets[text_indices] + stride * concat_ranges(0, passage_counts)
        ends = np.minimum(starts + 2 * stride, offsets[text_indices + 1])

        terms = self._vocabulary.get_indexer(hashes)
        term_offsets = lengths_to_offsets(terms >= 0)
        retrieved = {}
        for passages, entries, scores in self._index.search(
            terms[terms >= 0],
            term_offsets[starts],
            term_offsets[ends],
            self._settings.min_score,
        ):
            hits = (
                text_indices[passages],
                self._item_of[entries],
                self._piece_of[entries],
                scores,
            )
            for text_idx, item_idx, chunk_idx, score in zip(*hits, strict=True):
                best = retrieved.setdefault(text_idx, {}).setdefault(item_idx, {})
                best[chunk_idx] = max(
                    min(round(score, 6), 1.0), best.get(chunk_idx, 0.0)
                )
        return retrieved

    def _parts(self, item_idx: int, chunk_indices: Iterable[int]) -> list[np.ndarray]:
        """Return word hashes for the question, answer and, for long items, the given chunks."""
        parts = [
            self._items[column][item_idx].values.to_numpy().view(np.uint64)
            for column in ("question", "answer")
        ]
        item_hashes = np.concatenate(parts)
        if (num_chunks := -(-len(item_hashes) // self._settings.piece_words)) == 1:
            return parts
        bounds = -(-np.arange(num_chunks + 1) * len(item_hashes) // num_chunks)
        chunks = (item_hashes[bounds[i] : bounds[i + 1]] for i in chunk_indices)
        return parts + [
            chunk for chunk in chunks if len(chunk) >= self._settings.min_words
        ]

    def _overlaps(self, tokens: np.ndarray, hits: dict[int, dict]) -> list[list[float]]:
        """Return the fraction of n-grams found in the text for each item's ``_parts``."""
        ngram_size = self._settings.ngram_words
        ngrams = {}

        def compute_overlap(hashes: np.ndarray) -> float:
            if not (width := min(ngram_size, len(hashes))):
                return 0.0
            if width not in ngrams:
                ngrams[width] = np.sort(
                    hash_shingles(tokens, np.array([0, len(tokens)]), width)[0]
                )
            part_ngrams, _ = hash_shingles(hashes, np.array([0, len(hashes)]), width)
            nearest = ngrams[width].take(
                np.searchsorted(ngrams[width], part_ngrams), mode="clip"
            )
            return float(np.mean(nearest == part_ngrams))

        return [
            [compute_overlap(part) for part in self._parts(*hit)]
            for hit in hits.items()
        ]

    def _has_leaked(
        self,
        item_idx: int,
        question_overlap: float,
        answer_overlap: float,
        *chunk_overlaps: float,
    ) -> bool:
        settings = self._settings
        question_len = len(self._items["question"][item_idx])
        if any(overlap >= settings.piece_alone for overlap in chunk_overlaps):
            return True
        if (
            question_len >= settings.min_words
            and question_overlap >= settings.question_alone
        ):
            return True
        return answer_overlap >= settings.min_overlap and (
            question_overlap >= settings.min_overlap or not question_len
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = words(texts.to_pylist())
        leaks = [[] for _ in range(len(texts))]
        for text_idx, scores in self._retrieve(hashes, offsets).items():
            overlaps = self._overlaps(
                hashes[offsets[text_idx] : offsets[text_idx + 1]], scores
            )
            leaks[text_idx] = [
                (
                    self._items["item_id"][item].as_py(),
                    max(scores[item].values()),
                    *overlap[:2],
                )
                for item, overlap in zip(scores, overlaps, strict=True)
                if self._has_leaked(item, *overlap)
            ]
        return pa.array(leaks, self._result_type)


def _find_shard_leaks(
    text: Column,
    items: DataFrame,
    postings: DataFrame,
    result_type: str,
    settings: LeakSettings,
) -> Column:
    items_table = items.toArrow()
    if not items_table.num_rows:
        return F.array().cast(result_type)
    shard = _ShardSearcher.build(items_table, postings.toArrow().to_pandas(), settings)
    broadcast_shard = items.sparkSession.sparkContext.broadcast(shard)
    return map_batches(
        text, lambda: _ShardSearcher(broadcast_shard.value, settings), result_type
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    output_col: str = "leaks",
    settings: LeakSettings = LeakSettings(),
) -> DataFrame:
    """Add a column listing the benchmark items found in each text, sorted by item id.

    ``items`` is the output of ``prepare_benchmark_items``. Each match includes its score, question
    overlap and answer overlap.

    Matching ignores case and punctuation. Null or empty texts have no leaks, and duplicate rows get
    identical results. Duplicate items are reported once per distinct id. Texts are never shuffled:
    items are indexed and broadcast in shards of bounded size, and texts are scanned once per shard.
    """
    items = checkpoint(
        items.withColumn("words", F.size("question") + F.size("answer"))
        .where(F.col("words") >= settings.min_words)
        .withColumn(
            "key", F.xxhash64("item_id", F.size("question"), "question", "answer")
        )
        .distinct()
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    result_type = (
        f"array<struct<item_id: {id_type}, {': double, '.join(_LEAK_METRICS)}: double>>"
    )
    num_shards = -(-(items.agg(F.sum("words")).first()[0] or 0) // settings.shard_words)
    postings = checkpoint(_build_postings(items, settings)) if num_shards else None

    docs = docs.withColumn(output_col, F.array().cast(result_type))
    for shard_idx in range(num_shards):
        in_shard = F.pmod("key", F.lit(num_shards)) == shard_idx
        shard_leaks = _find_shard_leaks(
            sanitize_text(text_col),
            items.where(in_shard),
            postings.where(in_shard),
            result_type,
            settings,
        )
        # Checkpoint between shards so that each task holds only one index in memory.
        docs = checkpoint(docs) if shard_idx else docs
        docs = docs.withColumn(
            output_col, F.sort_array(F.concat(output_col, shard_leaks))
        )
    return docs


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    settings: LeakSettings = LeakSettings(),
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, leaving the other rows unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        find_leaks(rows, items, settings=settings)
        .where("size(leaks) = 0")
        .select("row.*")
    )
