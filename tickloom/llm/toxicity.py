"""Toxicity scoring with a weighted lexicon, robust to obfuscated spelling.

Texts and terms go through the same normalisation of case, homoglyphs, invisible characters and
leetspeak. One Aho-Corasick automaton then finds all terms and exception phrases in a single pass.
Matches inside an exception phrase are ignored. The score is a logistic function of the matched
weight, normalised by text length.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.text import (
    WORD_CHARACTERS,
    code_points,
    map_batches,
    iter_chunks,
    sanitize_text,
)
from tickloom.llm.training import drop_near_duplicates, sample_labelled_texts
from tickloom.session import checkpoint

# Harmless phrases that contain a word which is also used as an insult.
BENIGN_PHRASES = (
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Maps each Latin letter to its Cyrillic and Greek homoglyphs.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сСϲϹ",
    "d": "ԁԀ",
    "e": "еЕεΕ",
    "h": "һҺнНηΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМμΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "ζΖ",
}
# Leetspeak substitutions. The digit 1 is left as is because it can mean either i or l.
_LEET_DIGITS = {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
_INVISIBLE = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)

_SPACE = ord(" ")
_MAX_AMBIGUOUS_LETTERS = 6
_LENGTH_POWERS = (1.0, 0.75, 0.5)
_RESULT_TYPE = (
    "struct<score: double, density: double, words: bigint, terms: array<string>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the logistic parameters that map density to score.

    Density is the matched weight divided by a length factor: the length in hundreds of words,
    raised to ``length_power``. With a power below 1, benign text dilutes an abusive passage
    sublinearly. ``padding_words`` is added to every text's length as smoothing, so that a single
    match doesn't flag a short text.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = BENIGN_PHRASES
    padding_words: float = 100.0
    bias: float = -4.0
    slope: float = 5.0
    length_power: float = 1.0

    def dilution(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the length normalisation divisor for each word count."""
        return (
            np.maximum(word_counts + self.padding_words, 1) / 100
        ) ** self.length_power


def _build_normalization_table() -> np.ndarray:
    """Map code points to normalised ones: a space for separators, 0 for dropped characters."""
    overrides = {
        ord(glyph): ord(letter)
        for letter, glyphs in _HOMOGLYPHS.items()
        for glyph in glyphs
    }
    overrides |= {ord(digit): ord(letter) for digit, letter in _LEET_DIGITS.items()}
    overrides |= {ord(symbol): ord(symbol) for symbol in _LEET_SYMBOLS} | dict.fromkeys(
        map(ord, _INVISIBLE), 0
    )
    table = np.where(WORD_CHARACTERS == 0, _SPACE, WORD_CHARACTERS).astype("<u4")
    table[list(overrides)] = list(overrides.values())
    # Normalise full-width, circled and mathematical letters the same way as their base letters.
    forms = (unicodedata.normalize("NFKC", chr(point)) for point in range(len(table)))
    bases = [ord(form) if len(form) == 1 else point for point, form in enumerate(forms)]
    return table.take(bases, mode="clip")


_NORMALIZATION_TABLE = _build_normalization_table()


def _normalize_chunk(points: np.ndarray, breaks: np.ndarray) -> str:
    """Normalise a chunk, writing newlines at in-range ``breaks`` and dropping the leading space."""
    normalized = _NORMALIZATION_TABLE.take(points, mode="clip")
    normalized[breaks[(breaks >= 0) & (breaks < len(points))]] = ord("\n")
    if not normalized.all():
        normalized = normalized[normalized != 0]
    # Treat a symbol as a letter only if a letter follows: "$tup!d", but not "stupid!". All three
    # symbols sort between the space and "A", and no uppercase letters remain at this point.
    symbol_idx = np.flatnonzero((normalized > _SPACE) & (normalized < ord("A")))
    in_word = (normalized[symbol_idx + 1] > ord("A")) | (
        normalized[symbol_idx + 1] == ord("1")
    )
    for symbol, letter in _LEET_SYMBOLS.items():
        is_match = normalized[symbol_idx] == ord(symbol)
        normalized[symbol_idx[is_match]] = np.where(
            in_word[is_match], ord(letter), _SPACE
        )
    is_space = normalized == _SPACE
    collapsed = normalized[1:][~(is_space[1:] & is_space[:-1])]
    return collapsed.tobytes().decode("utf-32-le")


def fold(texts: list[str]) -> list[str]:
    """Normalise texts to lowercase words, separated and surrounded by single spaces."""
    points, offsets = code_points(texts, "   ")
    chunks = (
        _normalize_chunk(chunk, offsets - 2 - start)
        for start, chunk in iter_chunks(points)
    )
    return "".join(chunks).split("\n")[1:-1]


def _spelling_variants(phrase: str) -> list[str]:
    """Return the variants of a normalised phrase with each i and l optionally replaced by 1.

    Above ``_MAX_AMBIGUOUS_LETTERS``, each of the two letters is replaced everywhere or not at all.
    """
    choices = [letter + "1" if letter in "il" else letter for letter in phrase]
    if sum(len(choice) > 1 for choice in choices) <= _MAX_AMBIGUOUS_LETTERS:
        return ["".join(letters) for letters in itertools.product(*choices)]
    return [
        phrase.replace("i", i_char).replace("l", l_char)
        for i_char in "i1"
        for l_char in "l1"
    ]


class LexiconMatcher:
    """Scores batches of texts using an Aho-Corasick automaton built from a lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        terms = [*lexicon.weights, *[None] * len(lexicon.exceptions)]
        for term, phrase in zip(
            terms, fold([*lexicon.weights, *lexicon.exceptions]), strict=True
        ):
            for variant in _spelling_variants(phrase) if phrase.strip() else ():
                self._automaton.add_word(variant, (len(variant), term))
        self._automaton.make_automaton()

    def _terms(self, normalized_text: str) -> list[str]:
        """Return every term occurrence that isn't contained in an exception phrase."""
        matches = self._automaton.iter(normalized_text) if len(self._automaton) else ()
        matched_terms, exception_end = [], -1
        for _, negated_end, term in sorted(
            (end - n, -end, term) for end, (n, term) in matches
        ):
            if term is None:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                matched_terms.append(term)
        return matched_terms

    def __call__(self, texts: pa.Array) -> pa.Array:
        lexicon = self._lexicon
        normalized = fold(texts.to_pylist())
        matches = [self._terms(text) for text in normalized]
        weights = np.array(
            [sum(map(lexicon.weights.get, terms)) for terms in matches], float
        )
        word_counts = np.array([text.count(" ") - 1 for text in normalized], np.int64)
        density = weights / lexicon.dilution(word_counts)
        score = _logistic(lexicon.bias + lexicon.slope * density)
        terms = pa.array(
            [sorted(set(terms)) for terms in matches], pa.list_(pa.string())
        )
        columns = {
            "score": score,
            "density": density,
            "words": word_counts,
            "terms": terms,
        }
        return pa.record_batch(columns).to_struct_array()


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct column: ``score`` (0 to 1), ``density``, ``words`` count and matched ``terms``.

    Matches terms anywhere in a text of any length, without a shuffle. Null and empty texts score
    the same as any text with no matches. Duplicate rows get identical results.
    """
    toxicity = map_batches(
        sanitize_text(text_col), lambda: LexiconMatcher(lexicon), _RESULT_TYPE
    )
    return docs.withColumn(output_col, toxicity)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        score_toxicity(rows, lexicon)
        .filter(F.col("toxicity.score") < threshold)
        .select("row.*")
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    base_lexicon: Lexicon = Lexicon({}),
    max_rows: int = 12000,
    max_terms: int = 5000,
) -> Lexicon:
    """Extend ``base_lexicon`` with learned terms, and fit the length power, bias and slope.

    Trains on at most ``max_rows`` full texts that ``labels`` marks as toxic (1) or clean (0). Exact
    duplicates are dropped, and near-duplicates are also dropped for term selection. Null labels are
    ignored. Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    binary_labels = labels.select(
        id_col, (F.col(label_col).cast("int") > 0).alias(label_col)
    )
    sample = sample_labelled_texts(
        docs, binary_labels, label_col, id_col, text_col, max_rows
    )
    texts = checkpoint(sample.texts.select("label", "text").distinct())
    class_counts = dict(texts.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return base_lexicon

    learned_weights = _select_toxic_terms(
        checkpoint(drop_near_duplicates(texts)), max_terms
    )
    lexicon = replace(base_lexicon, weights={**learned_weights, **base_lexicon.weights})
    unnormalized = score_toxicity(texts, replace(lexicon, length_power=0.0))
    rows = sorted(
        unnormalized.select("label", "toxicity.density", "toxicity.words").collect()
    )
    targets, matched_weights, word_counts = np.array(rows, float).T
    sample_weights = np.array(
        [sample.totals[row.label] / class_counts[row.label] for row in rows]
    )
    fits = [
        _calibrate_lexicon(
            candidate,
            matched_weights / candidate.dilution(word_counts),
            targets,
            sample_weights / sample_weights.mean(),
        )
        for candidate in (
            replace(lexicon, length_power=power) for power in _LENGTH_POWERS
        )
    ]
    return min(fits, key=lambda fit: fit[1])[0]


def _select_toxic_terms(texts: DataFrame, max_terms: int) -> dict[str, float]:
    """Select words strongly overrepresented in toxic texts, using a log-likelihood ratio test.

    A word's weight is the fraction of its use attributable to toxicity, shrunk for rare words.
    """

    def extract_unique_words(batch: pa.Array) -> pa.Array:
        unique_words = [list(set(text.split())) for text in fold(batch.to_pylist())]
        return pa.array(unique_words, pa.list_(pa.string()))

    num_toxic, num_clean = texts.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    words = map_batches(F.col("text"), lambda: extract_unique_words, "array<string>")
    toxic_doc_freq = F.count_if("label")
    clean_doc_freq = F.count_if(~F.col("label"))
    log_likelihood_ratio = sum(
        freq
        * F.log(
            F.greatest(freq, F.lit(1)) / F.count("*") * ((num_toxic + num_clean) / size)
        )
        for freq, size in ((toxic_doc_freq, num_toxic), (clean_doc_freq, num_clean))
    )
    excess = toxic_doc_freq - clean_doc_freq * (num_toxic / num_clean)
    return dict(
        texts.select("label", words.alias("words"))
        .select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            log_likelihood_ratio.alias("evidence"),
            (excess >= 0.85 * toxic_doc_freq).alias("telling"),
            (excess / (toxic_doc_freq + 1)).alias("weight"),
        )
        .filter("telling AND evidence >= 6.5")
        .orderBy(F.desc("evidence"), "word")
        .limit(max_terms)
        .select("word", "weight")
        .collect()
    )


def _calibrate_lexicon(
    lexicon: Lexicon, density: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[Lexicon, float]:
    """Fit the bias and slope, and return the updated lexicon with its log loss.

    Uses logistic regression with damped Newton steps and weak L2 regularisation towards the
    current parameters.
    """
    features = np.column_stack((np.ones(len(density)), density))
    prior = np.array([lexicon.bias, lexicon.slope])
    l2_reg = 0.1
    coefs = prior.copy()
    for _ in range(100):
        scores = _logistic(features @ coefs)
        gradient = features.T @ (weights * (scores - targets)) + l2_reg * (
            coefs - prior
        )
        hessian = (
            features.T * (weights * scores * (1 - scores))
        ) @ features + l2_reg * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, 2 * np.abs(step).max())
    loss = weights @ np.logaddexp(0, (1 - 2 * targets) * (features @ coefs))
    return replace(lexicon, bias=float(coefs[0]), slope=float(coefs[1])), float(loss)
