"""Tests that tree-merging BPE-encoded chunks gives the same token ids as encoding the full text."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import column, create_documents_df, generate_words
from tests.support import assert_rows_equal, create_df
from tickloom.llm import bpe

WORD_LEVEL, BYTE_LEVEL = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "path", [WORD_LEVEL, BYTE_LEVEL], ids=["words", "bytes"]
)
ACUTE = "\N{COMBINING ACUTE ACCENT}"
GRAVE_BELOW = "\N{COMBINING GRAVE ACCENT BELOW}"
TEXT_FRAGMENTS = [
    *"a e the ing É İ Σ ß 7 42 . , ! ' 's 'll <| |> <|endoftext|> 漢 😀".split(),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\0",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        ACUTE,
        GRAVE_BELOW,
    ),
]
TEXT_STRATEGY = st.lists(
    st.builds(
        str.__mul__,
        st.sampled_from(TEXT_FRAGMENTS),
        st.sampled_from([1, 1, 1, 1, 2, 3, 90]),
    ),
    max_size=120,
).map("".join)

load_tokenizer = cache(Tokenizer.from_file)


def encode_reference(path: str, text: str | None) -> list[int]:
    return load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def encode_chunked(path: str, text: str, leaf_bytes: int) -> list[int]:
    chunks = bpe.split_into_leaves(text, leaf_bytes)
    leaves = [
        bpe.EncodedChunk(
            chunk, np.array(encode_reference(path, chunk), bpe.TOKEN_ID_DTYPE)
        )
        for chunk in chunks
    ]
    return bpe.merge_encodings(load_tokenizer(path), leaves).ids.tolist()


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=150)
@given(TEXT_STRATEGY, st.sampled_from([20, 150, 400]))
def test_chunked_encoding_matches_reference_at_any_boundary(path, text, leaf_bytes):
    assert encode_chunked(path, text, leaf_bytes) == encode_reference(path, text)


@PARAMETRIZE_TOKENIZERS
@pytest.mark.parametrize(
    "text",
    [
        "a" * 3001,
        "x" + " " * 3000 + "y",
        "'" * 999 + "s",
        "a" + GRAVE_BELOW * 999 + ACUTE + " b",
    ],
    ids=["one word", "spaces", "apostrophes", "marks"],
)
def test_merge_window_expands_for_runs_longer_than_a_leaf(path, text):
    assert encode_chunked(path, text, 300) == encode_reference(path, text)


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=60)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_word_deduplication_preserves_token_ids(path, texts):
    packed = pa.chunked_array(
        bpe.LeafEncoder(load_tokenizer(path))(pa.array(texts))
    ).to_pylist()
    actual = [np.frombuffer(ids, bpe.TOKEN_ID_DTYPE).tolist() for ids in packed]
    assert actual == [encode_reference(path, text) for text in texts]


def test_encodes_and_decodes_edge_case_rows_and_long_texts(spark):
    long_text = " ".join(generate_words(random.Random(1), 30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, long_text),
        (5, long_text),
        (5, long_text),
        (5, long_text[::-1]),
    ]
    rows += [(6, "Hello<|endoftext|> wörld")] * 2
    docs = create_df(
        spark,
        [(*row, 0, 0) for row in rows],
        "id bigint, body string, text int, ids int",
    )
    decoded = bpe.decode(bpe.encode(docs, WORD_LEVEL, "id", "body"), WORD_LEVEL)
    expected = [
        (
            doc_id,
            encode_reference(WORD_LEVEL, text),
            load_tokenizer(WORD_LEVEL).decode(
                encode_reference(WORD_LEVEL, text), False
            ),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        decoded.select("id", bpe.unpack_token_ids("token_ids"), "decoded"), expected
    )


def test_byte_level_tokenizer_round_trips(spark):
    texts = ["", "".join(random.Random(2).choices(TEXT_FRAGMENTS, k=3000))]
    encoded = bpe.encode(create_documents_df(spark, texts), BYTE_LEVEL, leaf_bytes=500)
    assert column(bpe.decode(encoded, BYTE_LEVEL), "decoded") == texts


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    df = create_df(
        spark,
        [(0, None, 1), (1, b"\xff" * 4, 1)],
        "doc_id int, ids binary, decoded int",
    )
    assert column(bpe.decode(df, WORD_LEVEL, "ids"), "decoded") == ["", ""]


def test_empty_input(spark):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), WORD_LEVEL), WORD_LEVEL
        ).collect()
        == []
    )


def test_next_text_does_not_split_trailing_whitespace():
    words, offsets = bpe._split_into_words(pa.array(["\n\n", "", "a b."]))
    assert words.to_pylist() == [b"", b"\n\n", b"a", b" b", b"."]
    assert offsets.tolist() == [1, 2, 2, 5]
