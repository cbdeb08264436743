"""Tests for block-max WAND against exhaustive scoring, and for leak detection on synthetic text."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    column,
    create_documents_df,
    get_physical_plan,
    generate_words,
)
from tests.support import create_df
from tickloom.llm.decontamination import (
    LeakSettings,
    prepare_benchmark_items,
    drop_contaminated,
    find_leaks,
)
from tickloom.llm.wand import BlockMaxIndex

ITEMS_SCHEMA = "item_id bigint, text string"


def get_leaked_ids(df) -> list[list]:
    return [[leak["item_id"] for leak in leaks] for leaks in column(df, "leaks")]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.9])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    impacts = rng.random((77, 60)) * (rng.random((77, 60)) < 1 / np.arange(1, 61))
    impacts[np.arange(77), np.arange(77) % 60] += 0.1
    impacts /= impacts.sum(axis=1, keepdims=True)
    index = BlockMaxIndex.build(
        *np.nonzero(impacts), impacts[impacts > 0], threshold / 2
    )

    terms = rng.integers(60, size=3000)
    starts = np.arange(0, 2960, 20)
    scores = np.array(
        [impacts[:, np.unique(terms[n : n + 40])].sum(axis=1) for n in starts]
    )
    batches = index.search(terms, starts, starts + 40, threshold)
    hits = sorted(hit for batch in batches for hit in zip(*batch, strict=True))
    assert (
        hits
        and [[*hit[:2]] for hit in hits] == np.argwhere(scores >= threshold).tolist()
    )
    assert np.allclose([score for *_, score in hits], scores[scores >= threshold])


@pytest.mark.parametrize("shard_words", [500_000, 900])
def test_detects_injected_items_without_false_positives(spark, shard_words):
    rng = random.Random(2)
    items = [generate_words(rng, rng.randint(15, 64)) for _ in range(30)] + [
        generate_words(rng, 400)
    ]
    edited = [word if pos % 12 else "changed" for pos, word in enumerate(items[30])]
    cases = [([n], item) for n, item in enumerate(items)] + [
        ([1], [f"{word.upper()},\n" for word in items[1]]),
        ([2, 3], items[3] + generate_words(rng, 50_000) + items[2]),
        ([30], edited),
        ([], rng.sample(items[4], len(items[4]))),
        ([], items[5][:5]),
        ([], []),
    ]
    texts = [
        " ".join(generate_words(rng, 7 * n) + words)
        for n, (_, words) in enumerate(cases)
    ]
    benchmark = prepare_benchmark_items(
        create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    settings = LeakSettings(shard_words=shard_words)
    result = find_leaks(create_documents_df(spark, texts), benchmark, settings=settings)
    assert get_leaked_ids(result) == [ids for ids, _ in cases]
    assert "Exchange" not in get_physical_plan(result)


def test_detects_excerpts_of_long_items(spark):
    rng = random.Random(3)
    item = generate_words(rng, 400)
    other_item = generate_words(rng, 300)
    edited = [word if pos % 30 else "changed" for pos, word in enumerate(item)]
    cases = [([0], item[start : start + 100]) for start in range(0, 301, 7)] + [
        ([0], item[:220]),
        ([0], item[-240:]),
        ([0], edited[100:250]),
        ([0, 1], other_item[60:120] + item[:58]),
        ([], rng.sample(item[:58], 58)),
        ([], item[:20]),
    ]
    texts = [
        " ".join(generate_words(rng, 90) + words + generate_words(rng, 40))
        for _, words in cases
    ]
    benchmark = prepare_benchmark_items(
        create_df(spark, enumerate(map(" ".join, (item, other_item))), ITEMS_SCHEMA)
    )
    assert get_leaked_ids(find_leaks(create_documents_df(spark, texts), benchmark)) == [
        ids for ids, _ in cases
    ]


def test_question_and_answer_overlap_are_scored_separately(spark):
    question = "Which river flows through the old town of Examplia in spring?"
    answer = "The Foo"
    items_df = create_df(
        spark, [("q1", question, answer)], "name string, ask string, say string"
    )
    texts = [f"{question} It is the Foo.", question, "The Foo is a river."]
    result = find_leaks(
        create_documents_df(spark, texts),
        prepare_benchmark_items(items_df, *items_df.columns),
    )
    assert column(result, "leaks.question_overlap") == [[1.0], [1.0], []]
    assert column(result, "leaks.answer_overlap") == [[1.0], [0.0], []]


def test_edge_case_rows(spark):
    item = "one two three four five six seven eight"
    rows = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "one two"),
    ]
    items = prepare_benchmark_items(create_df(spark, rows, ITEMS_SCHEMA))
    docs = create_documents_df(spark, [None, "", "one two", item, item]).withColumn(
        "leaks", F.lit("mine")
    )
    assert get_leaked_ids(find_leaks(docs, items)) == [
        [],
        [],
        [],
        [None, 1, 2],
        [None, 1, 2],
    ]
    assert column(drop_contaminated(docs, items), "leaks") == ["mine"] * 3
    assert find_leaks(create_documents_df(spark, []), items).collect() == []


def test_empty_benchmark(spark):
    items = prepare_benchmark_items(create_df(spark, [], ITEMS_SCHEMA))
    assert get_leaked_ids(
        find_leaks(create_documents_df(spark, ["any text"]), items)
    ) == [[]]
