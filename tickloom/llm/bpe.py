"""Distributed byte-pair encoding (BPE) using a tree merge, and decoding.

Long texts are recursively halved into short leaves, ignoring word boundaries. The leaves are
distributed across the cluster and encoded independently, then merged pairwise up the tree: a window
around each boundary is re-encoded, and doubled until its tokens match those on both sides.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training jobs
memory-map. ``unpack_token_ids`` converts them to an array column.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.arrays import lengths_to_offsets, pack_rows, unpack_rows
from tickloom.llm.text import map_batches, batch_by_bytes, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 << 20

_INITIAL_WINDOW_CHARS = 64
_MIN_MATCHING_TOKENS = 3
_SHARED_WORDS_BYTES = 32 << 20
_LIBRARY_BYTES = 4096

# Byte classes. No UTF-8 whitespace character starts with a byte classed as visible.
_BLANK, _VISIBLE, _LETTER, _STOP = 1, 2, 3, 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[[*b" \n"]] = _BLANK
_BYTE_CLASSES[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _VISIBLE
_BYTE_CLASSES[[*string.ascii_letters.encode()]] = _LETTER
_BYTE_CLASSES[[*b",.;:!?"]] = _STOP
_PROBE_TEXT = "It's one of the  best, isn't it?\n\nYes.No:\n  1234 Éé 漢字 (x) ... 'll a.\nb \t c!'s"


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer)


class LeafEncoder:
    """Encodes short texts, deduplicating words if the tokenizer encodes them independently."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" x ".join([_PROBE_TEXT, *added_tokens, ""])])
        self._words_apart = [*self._by_words(probe)] == [*self._whole(probe)]

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the packed token ids of the texts in batches."""
        for batch in batch_by_bytes(texts, _SHARED_WORDS_BYTES):
            yield from (
                self._by_words(batch) if self._words_apart else self._whole(batch)
            )

    def _whole(self, texts: pa.Array) -> Iterator[pa.Array]:
        for batch in batch_by_bytes(texts, _LIBRARY_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            rows = [encoding.ids for encoding in encodings]
            yield pack_rows(
                np.fromiter(chain(*rows), TOKEN_ID_DTYPE),
                lengths_to_offsets([*map(len, rows)]),
            )

    def _by_words(self, texts: pa.Array) -> Iterator[pa.Array]:
        words, batch_word_offsets = zip(
            *map(_split_into_words, batch_by_bytes(texts)), strict=True
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        del words
        word_tokens = pa.concat_arrays(
            [*self._whole(dict_encoded.chunk(0).dictionary.cast(pa.string()))]
        )
        for batch, word_offsets in zip(
            dict_encoded.chunks, batch_word_offsets, strict=True
        ):
            ids, offsets = unpack_rows(word_tokens.take(batch.indices), TOKEN_ID_DTYPE)
            yield pack_rows(ids, offsets[word_offsets])


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of the texts, including whitespace, and each text's offset into them.

    An empty word is prepended, because Arrow would drop a batch with no words.
    """
    data, text_offsets = unpack_rows(texts, np.uint8)
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _BLANK) & (byte_classes[1:] >= _VISIBLE)
    # Trailing whitespace does not start a word, regardless of how the next text begins.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        pack_rows(data, np.append(0, boundaries)),
        np.searchsorted(boundaries, text_offsets) + 1,
    )


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Halve a text repeatedly until the average leaf size is at most ``leaf_bytes``."""
    count = 1 << (max(len(text.encode()) - 1, 0) // leaf_bytes).bit_length()
    return [
        text[len(text) * n // count : len(text) * (n + 1) // count]
        for n in range(count)
    ]


def merge_encodings(tokenizer: Tokenizer, leaves: list[EncodedChunk]) -> EncodedChunk:
    """Recursively merge leaf encodings into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(tokenizer, leaves[:middle])
    right = merge_encodings(tokenizer, leaves[middle:])

    width = _INITIAL_WINDOW_CHARS
    while (ids := _splice_encodings(tokenizer, left, right, width)) is None:
        width *= 2
    return EncodedChunk(left.text + right.text, ids)


def _splice_encodings(
    tokenizer: Tokenizer, left: EncodedChunk, right: EncodedChunk, width: int
) -> np.ndarray | None:
    """Merge ids by re-encoding ``width`` characters on each side. Return None on a mismatch."""
    tail = left.text[-width:]
    head = right.text[:width]
    tail_ids, head_ids, window_ids = (
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE)
        for text in (tail, head, tail + head)
    )
    left_splice = _find_splice_point(left, EncodedChunk(tail, tail_ids), window_ids)
    right_splice = _find_splice_point(
        EncodedChunk(right.text, right.ids[::-1]),
        EncodedChunk(head, head_ids[::-1]),
        window_ids[::-1],
    )
    if (
        left_splice is None
        or right_splice is None
        or left_splice[1] + right_splice[1] > len(window_ids)
    ):
        return None
    return np.concatenate(
        (
            left.ids[: left_splice[0]],
            window_ids[left_splice[1] : len(window_ids) - right_splice[1]],
            right.ids[len(right.ids) - right_splice[0] :],
        )
    )


def _find_splice_point(
    chunk: EncodedChunk, overlap: EncodedChunk, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the number of chunk ids to keep and window ids to skip, or None on a mismatch.

    All ids are ordered towards the merge boundary. ``overlap`` is the part of the chunk inside the
    window. It shares the window's start and the chunk's end, which aligns all three without
    character offsets.
    """
    if len(overlap.text) == len(chunk.text):
        return 0, 0
    if all(map(unicodedata.combining, overlap.text)):
        # Normalisation can compose these combining marks with a letter outside the window.
        return None
    window_matches = _common_prefix_length(overlap.ids, window_ids)
    chunk_matches = _common_prefix_length(overlap.ids[::-1], chunk.ids[::-1])
    if window_matches + chunk_matches - len(overlap.ids) < _MIN_MATCHING_TOKENS:
        return None
    return len(chunk.ids) - len(overlap.ids) + window_matches, window_matches


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))


class _Decoder:
    """Decodes packed token ids. Tokens are joined with spaces if the tokenizer has no decoder."""

    def __init__(self, tokenizer: Broadcast) -> None:
        vocab_size = max(tokenizer.value.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(tokenizer.value.id_to_token, range(vocab_size)), pa.string()
        )
        self._tokenizer = tokenizer

    def __call__(self, packed: pa.Array) -> pa.Array:
        tokenizer, (ids, offsets) = self._tokenizer.value, unpack_rows(
            packed, TOKEN_ID_DTYPE
        )
        all_in_vocab = not self._tokens.null_count and ids.max(initial=0) < len(
            self._tokens
        )
        if tokenizer.decoder is None and all_in_vocab:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
            )
        rows = np.split(ids, offsets[1:-1])
        return pa.array(
            [tokenizer.decode(row.tolist(), False) for row in rows], pa.string()
        )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_bytes: int = 1 << 15,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's id and packed ``token_ids``, encoded with a ``tokenizers`` JSON file.

    The result matches encoding the full text, with no added special tokens, truncation or padding.
    Texts of up to ``leaf_bytes`` are not split or shuffled. Null or empty text produces no tokens.
    Rows with a null or duplicate id each get their own result. Other columns are dropped.

    ``round_trip`` adds the ``decoded`` column from ``decode`` without a second worker per task.
    """
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    decoder = _Decoder(tokenizer_bc) if round_trip else None
    result_schema = (
        "token_ids binary, decoded string" if round_trip else "token_ids binary"
    )

    def build_result(ids: pa.Array) -> pa.Array:
        columns = (
            {"token_ids": ids, "decoded": decoder(ids)}
            if decoder
            else {"token_ids": ids}
        )
        return pa.record_batch(columns).to_struct_array()

    def encode_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return chain.from_iterable(map(LeafEncoder(tokenizer_bc.value), batches))

    def encode_short_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(build_result, encode_leaves(batches))

    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for doc in (row.as_py() for batch in batches for row in batch):
            leaves = [
                EncodedChunk(leaf["text"], np.frombuffer(leaf["ids"], TOKEN_ID_DTYPE))
                for leaf in doc
            ]
            yield build_result(
                pa.array(
                    [merge_encodings(tokenizer_bc.value, leaves).ids.tobytes()],
                    pa.binary(),
                )
            )

    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text, leaf_bytes) for text in texts.to_pylist()]
        )

    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    is_leaf = F.octet_length("text") <= leaf_bytes
    short_docs = texts.filter(is_leaf).select(
        "id", F.arrow_udf(encode_short_texts, result_schema)(sanitize_text("text"))
    )
    leaves = map_batches(sanitize_text("text"), lambda: split_texts, "array<string>")
    long_docs = (
        texts.filter(~is_leaf)
        .select("id", F.sha2("text", 256).alias("digest"), leaves.alias("leaves"))
        .select("id", "digest", F.posexplode("leaves").alias("place", "text"))
        .groupBy("id", "digest", "place", "text")
        .agg(F.count("*").alias("copies"))
        .withColumn("ids", F.arrow_udf(encode_leaves, "binary")("text"))
        .groupBy("id", "digest", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "ids"))).alias(
                "leaves"
            )
        )
        .withColumn("result", F.arrow_udf(merge_leaves, result_schema)("leaves"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return (
        long_docs.select("id", "result")
        .union(short_docs)
        .select(F.col("id").alias(id_col), "result.*")
    )


def decode(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode packed token ids into a text column, keeping special tokens. Does not shuffle.

    Null or empty input decodes to an empty string. Out-of-vocabulary ids are skipped.
    """
    decoder = _Decoder(_broadcast_tokenizer(df.sparkSession, tokenizer_path))
    text = map_batches(F.coalesce(ids_col, F.lit(b"")), lambda: decoder, "string")
    return df.withColumn(output_col, text)


def with_digests(encoded: DataFrame) -> DataFrame:
    """Replace the ``decoded`` column with ``n_tokens`` and SHA-256 digests of the ids and text."""
    digests = {
        "n_tokens": (F.octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast(
            "long"
        ),
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def unpack_token_ids(packed: str | Column) -> Column:
    """Convert packed token ids to an integer array. Null becomes an empty array."""

    def unpack_batch(rows: pa.Array) -> pa.Array:
        ids, offsets = unpack_rows(rows, TOKEN_ID_DTYPE)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int64))

    return map_batches(
        F.coalesce(packed, F.lit(b"")), lambda: unpack_batch, "array<bigint>"
    )
