"""Tests for near-duplicate clustering against brute-force pairwise weighted Jaccard similarity."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import column, create_documents_df, generate_words
from tests.support import assert_rows_equal, collect, create_df
from tickloom.llm import minhash
from tickloom.llm.minhash import drop_near_duplicates, cluster_near_duplicates
from tickloom.llm.shingle_weights import (
    MinHashSettings,
    plan_shuffle_stages,
    shingle_profiles,
)
from tickloom.llm.weighted_sets import (
    ELEMENT_DTYPE,
    ConsistentSampler,
    parity_bitmap,
    weighted_jaccard,
)


def cluster_brute_force(texts: list[str]) -> list[int]:
    def count_shingles(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(
        shingle for doc_counts in counts.values() for shingle in doc_counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    weights = [
        Counter({s: n * idf[s] for s, n in counts[text].items()}) for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        pairs = (weights[a], weights[b]), (counts[texts[a]], counts[texts[b]])
        if any(
            (left & right).total() >= 0.8 * (left | right).total()
            for left, right in pairs
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("spread", [0.2, 1.0])
def test_sample_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    sampler = ConsistentSampler(1000)
    left = np.zeros(1200, ELEMENT_DTYPE)
    left["shingle"] = np.sort(rng.integers(0, 2**64, len(left), np.uint64))
    left["weight"] = rng.uniform(1, 20, len(left))
    right = left[100:].copy()
    right["weight"] *= rng.lognormal(0, spread, len(right))
    total_weight = left["weight"].sum() + right["weight"].sum()
    similarity = weighted_jaccard(left.tobytes(), right.tobytes(), total_weight)
    assert np.mean(sampler(left) == sampler(right)) == pytest.approx(
        similarity, abs=0.05
    )


def test_heavy_element_in_large_set_is_sampled_in_proportion_to_weight():
    sampler = ConsistentSampler(250)
    elements = np.ones(500_001, ELEMENT_DTYPE)
    elements["shingle"] = np.random.default_rng(5).integers(
        0, 2**64, len(elements), np.uint64
    )
    elements["weight"][0] = 125_000
    assert np.mean(sampler(elements) == sampler(elements[1:])) == pytest.approx(
        0.8, abs=0.08
    )


@pytest.mark.parametrize("changes", [0, 1, 40, 150])
def test_bitmap_hamming_distance_is_tight_lower_bound_on_differences(changes):
    rng = np.random.default_rng(7)
    left = np.ones(400, ELEMENT_DTYPE)
    left["shingle"] = rng.integers(0, 2**64, len(left), np.uint64)
    right = left[changes:].copy()
    right["count"][:changes] += 1
    diff_bits = parity_bitmap(left, 400) ^ parity_bitmap(right, 400)
    assert 1.5 * changes <= np.unpackbits(diff_bits.view(np.uint8)).sum() <= 2 * changes


@pytest.mark.parametrize(
    ("blocks", "fan_out", "hops"), [(1, 2, 1), (7, 7, 1), (8, 7, 2), (50, 4, 3)]
)
def test_shuffle_routes_each_hash_to_one_block_with_bounded_fan_out(
    blocks, fan_out, hops
):
    hashes = np.sort(np.random.default_rng(3).integers(0, 2**64, 500, np.uint64))
    hashes_by_block = dict.fromkeys(range(blocks), hashes)
    assert len(plan_shuffle_stages(blocks, fan_out)) == hops
    for stage in plan_shuffle_stages(blocks, fan_out):
        outputs = [
            stage.packets(block, keys, np.ones(len(keys)))
            for block, keys in hashes_by_block.items()
        ]
        packets = [packet for table in outputs for packet in table.to_pylist()]
        for endpoint in ("sender", "receiver"):
            assert (
                max(Counter(packet[endpoint] for packet in packets).values()) <= fan_out
            )
        hashes_by_block = {
            packet["receiver"]: np.frombuffer(packet["hashes"], np.uint64)
            for packet in packets
        }
    assert sorted(np.concatenate([*hashes_by_block.values()])) == list(hashes)


def test_weights_are_independent_of_shuffle_stage_count(spark):
    rng = random.Random(4)
    passages = [" ".join(generate_words(rng, 60)) for _ in range(12)]
    texts = [" ".join(rng.choices(passages, k=2)) for _ in range(60)] + ["", "?"]
    df = create_documents_df(spark, texts).select("text")
    single_stage, multi_stage = (
        sorted(shingle_profiles(df, len(texts), 20, settings).collect())
        for settings in (
            MinHashSettings(block_bytes=1),
            MinHashSettings(block_bytes=1, fan_out=3),
        )
    )
    assert len(single_stage) > 40
    assert multi_stage == single_stage


@pytest.mark.parametrize("crowded", [1, 256], ids=["by rare shingles", "by bands"])
def test_clusters_match_brute_force(spark, monkeypatch, crowded):
    rng, texts = random.Random(2), []
    for _ in range(3):
        original = generate_words(rng, 150)
        for _ in range(20):
            edited = list(original)
            for pos in rng.sample(range(0, 150, 15), rng.randrange(4)):
                edited[pos] = "edited"
            texts.append(" ".join(edited))
    # Each sliding window is similar only to its neighbors, so no single leader matches them all.
    words = generate_words(rng, 500)
    texts += [" ".join(words[start : start + 200]) for start in range(0, 300, 12)]
    texts += [" ".join(generate_words(rng, 50) + words[:50]) for _ in range(10)]
    texts += ["again " * 40, "again " * 44, "again " * 90]
    rng.shuffle(texts)

    monkeypatch.setattr(minhash, "_TILE_ROWS", 3)
    monkeypatch.setattr(minhash, "_CROWDED", crowded)
    small_block_settings = MinHashSettings(block_bytes=9000)
    result = cluster_near_duplicates(
        create_documents_df(spark, texts), settings=small_block_settings
    )
    expected = cluster_brute_force(texts)
    assert 15 < len(set(expected)) < 60
    assert column(result, "class_id") == expected


@pytest.mark.parametrize("copies", [1, 600])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, copies):
    # The texts and their edits are synthetic.
    rng = random.Random(6)
    original = generate_words(rng, 204)

    def generate_variant(num_edits: int) -> str:
        positions = rng.sample(range(4, 200, 5), num_edits)
        typos = {pos: f"typo{rng.randrange(100)}" for pos in positions}
        return " ".join(typos.get(pos, word) for pos, word in enumerate(original))

    # Shingle Jaccard similarity to the original is 180/220 after four edits, 160/240 after eight.
    similar = [generate_variant(4) for _ in range(copies)]
    dissimilar = [generate_variant(8) for _ in range(20)]
    texts = [" ".join(original), *similar, *dissimilar]
    result = cluster_near_duplicates(create_documents_df(spark, texts))
    assert column(result, "class_id") == [0] * (1 + copies) + list(
        range(1 + copies, len(texts))
    )


@pytest.mark.parametrize("crowded", [1, 256], ids=["by rare shingles", "by bands"])
def test_transitive_near_duplicates_form_one_cluster(spark, monkeypatch, crowded):
    # Synthetic chain: each text is four edits from the previous one, and only adjacent texts match.
    rng = random.Random(8)
    words = generate_words(rng, 204)
    positions = rng.sample(range(4, 200, 5), 40)
    texts = [" ".join(words)]
    for start in range(0, len(positions), 4):
        for pos in positions[start : start + 4]:
            words[pos] = "edited"
        texts.append(" ".join(words))
    monkeypatch.setattr(minhash, "_CROWDED", crowded)
    assert column(
        cluster_near_duplicates(create_documents_df(spark, texts)), "class_id"
    ) == [0] * len(texts)


def test_boilerplate_footer_does_not_affect_clustering(spark):
    rng = random.Random(9)
    footer = generate_words(rng, 100)
    bodies = [generate_words(rng, 100) for _ in range(200)]
    texts = [" ".join(body + footer) for body in bodies] + [" ".join(bodies[0])]
    result = cluster_near_duplicates(create_documents_df(spark, texts))
    assert column(result, "class_id") == [*range(200), 0]


def test_detects_near_duplicates_of_very_long_texts(spark):
    similarities = (0.81, 0.82, 0.83, 0.84, 0.85)
    length = 500_000
    texts = []
    shared_idf, unique_idf = (
        1 + math.log((1 + 2 * len(similarities)) / (1 + n)) for n in (2, 1)
    )
    for pair, similarity in enumerate(similarities):
        num_unique = int(
            length / (1 + 2 * unique_idf * similarity / (shared_idf * (1 - similarity)))
        )
        shared_words = [f"w{pair}x{n}" for n in range(length - num_unique)]
        texts += [
            " ".join(shared_words + [f"{side}{pair}x{n}" for n in range(num_unique)])
            for side in "ab"
        ]
    result = cluster_near_duplicates(create_documents_df(spark, texts))
    assert column(result, "class_id") == [0, 0, 2, 2, 4, 4, 6, 6, 8, 8]


def test_edge_case_rows(spark, without_broadcasts):
    words = generate_words(random.Random(3), 60_000)
    rows = [
        (1, None, 1),
        (2, "", 1),
        (3, "?!", 3),
        (4, "Two words", 4),
        (4, "Two words", 4),
        (5, "two, WORDS", 4),
        (None, "two words!", 4),
        (6, " ".join(words), 6),
        (7, " ".join(words[:-5]), 6),
        (8, " ".join(words[:30_000] + words[:30_000:-1]), 8),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string, node bigint")
    sizes = Counter(cluster_id for *_, cluster_id in rows)
    assert_rows_equal(
        cluster_near_duplicates(docs),
        [
            (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
            for doc_id, _, cluster_id in rows
        ],
    )
    assert collect(drop_near_duplicates(docs)) == [rows[n] for n in (0, 2, 3, 7, 9)]


def test_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
