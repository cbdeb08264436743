"""Tests for text normalization, lexicon matching and fitting, using synthetic insults and obfuscations."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import column, create_documents_df, generate_words
from tests.support import create_df
from tickloom.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "stupid": 1.0, "loser": 1.0, "trash": 0.5, "shut up": 2.0}
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t, 1os3r", ["idiot", "loser"]),
        ("$tup!d$$$", ["stupid"]),
        (
            "idi\N{CYRILLIC SMALL LETTER O}t ｌｏｓｅｒ 𝐭𝐫𝐚𝐬𝐡",
            ["idiot", "loser", "trash"],
        ),
        ("stu\N{ZERO WIDTH SPACE}pid", ["stupid"]),
        ("Shut...\n up", ["shut up"]),
        ("a closer look at idiotypes", []),
        ("the Trash-Can is idiot proof", []),
        ("trash in a trash can", ["trash"]),
    ],
)
def test_matcher_finds_expected_terms(text, terms):
    assert LexiconMatcher(LEXICON)(pa.array(["shut", text, "up"])).field(
        "terms"
    ).to_pylist() == [
        [],
        terms,
        [],
    ]


def test_density_is_normalized_by_total_word_count(spark):
    texts = [None, "", "idiot idiot trash", "fine " * 99_897 + "idiot idiot trash"] * 2
    docs = create_documents_df(spark, texts).withColumn("toxicity", F.lit("mine"))
    scored = column(score_toxicity(docs, LEXICON), "toxicity")
    assert [row["density"] for row in scored] == pytest.approx(
        [0, 0, 250 / 103, 0.0025] * 2
    )
    assert [row["score"] > 0.5 for row in scored] == [False, False, True, False] * 2
    assert column(drop_toxic(docs, LEXICON), "toxicity") == ["mine"] * 6


def test_fit_lexicon_learns_from_labels_and_ignores_duplicates(spark):
    rng = random.Random(1)
    insults = ["grobnak", "zurfle", "plimb"]
    texts = [
        generate_words(rng, 100) + rng.choices(insults, k=4 * (n % 5 == 0))
        for n in range(300)
    ]
    texts += [texts[0]] * 100
    docs = create_documents_df(spark, map(" ".join, texts))
    labels = [(n, int(text[-1] in insults)) for n, text in enumerate(texts)]
    lexicon = fit_lexicon(
        docs, create_df(spark, [*labels[100:], (1, None), (None, 1)], LABELS_SCHEMA)
    )
    assert sorted(lexicon.weights) == sorted(insults)
    scores = column(score_toxicity(docs, lexicon), "toxicity.score")
    assert [int(score >= 0.5) for score in scores] == [label for _, label in labels]


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(2)
    clean = [generate_words(rng, 100) for _ in range(300)]
    toxic = [generate_words(rng, 100) + ["grobnak"] * 3 for _ in range(30)]
    toxic += [[*toxic[0][:n], f"edit{n}", *toxic[0][n + 1 :]] for n in range(100)]
    docs = create_documents_df(spark, [*map(" ".join, clean + toxic), None, "", "?!"])
    labels = [(n, int(300 <= n < 430)) for n in range(433)]
    assert list(fit_lexicon(docs, create_df(spark, labels, LABELS_SCHEMA)).weights) == [
        "grobnak"
    ]


def test_fit_lexicon_learns_length_normalization_from_labels(spark):
    rng = random.Random(3)
    # (word count, insult count, label). The last group has fewer insults per word than the second.
    cases = (
        [(50, 0, 0)] * 200 + [(50, 1, 0)] * 10 + [(50, 4, 1)] * 20 + [(1000, 6, 1)] * 20
    )
    texts = [
        generate_words(rng, 20) + ["fine"] * n_words + ["grobnak"] * n_insults
        for n_words, n_insults, _ in cases
    ]
    docs = create_documents_df(spark, map(" ".join, texts))
    labels = [label for *_, label in cases]
    lexicon = fit_lexicon(docs, create_df(spark, enumerate(labels), LABELS_SCHEMA))
    scores = column(score_toxicity(docs, lexicon), "toxicity.score")
    assert lexicon.length_power < 1
    assert [int(score >= 0.5) for score in scores] == labels


def test_empty_tables(spark):
    lexicon = fit_lexicon(
        create_documents_df(spark, ["idiot"]), create_df(spark, [], LABELS_SCHEMA)
    )
    assert drop_toxic(create_documents_df(spark, ["idiot"]), lexicon).count() == 1
    assert score_toxicity(create_documents_df(spark, []), LEXICON).collect() == []
