"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import generate_words
from tests.support import create_arrow_table, assert_rows_equal
from tickloom.llm import bpe
from tickloom.llm.corpus import get_default_tokenizer_path

# The trailing document columns deliberately collide with names the operators use internally.
SCHEMAS = {
    "documents": "doc_id long, text string, n_chars long, toxicity int, row int, leaks int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(corpus_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(1)

    def generate_text(num_words: int = 120) -> str:
        return " ".join(generate_words(rng, num_words))

    item = generate_text(30)
    clean = [
        *((n, generate_text()) for n in range(60)),
        (60, None),
        (61, generate_text(20_000)),
    ]
    toxic = [
        (n, f"{generate_text(60)} grobnak grobnak {generate_text(30)} grobnak")
        for n in range(100, 120)
    ]
    duplicates = [clean[0], (200, clean[1][1]), (201, f"{clean[2][1]} more"), (202, "")]
    leak_and_pii = [
        (300, f"{generate_text()} {item} {generate_text()}"),
        (None, "Write to jo@example.com soon."),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in clean + toxic + duplicates + leak_and_pii
        ],
        labels=[(n, None, int(n >= 100)) for n, _ in clean + toxic[:-3]],
        benchmark=[(0, item)],
    )
    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda spark: f"{tmp_path}/stages"
    )

    encoded = corpus_pipeline.run(spark, corpus_dir).select(
        "doc_id", bpe.unpack_token_ids("token_ids")
    )
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected_docs = [*clean, (None, "Write to [EMAIL] soon.")]
    assert_rows_equal(
        encoded,
        [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in expected_docs],
    )
    redacted = spark.read.parquet(f"{tmp_path}/stages/personal_data")
    assert (
        redacted.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    )
    assert redacted.filter("NOT (n_chars <=> length(text))").isEmpty()


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
