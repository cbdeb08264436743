"""A small labelled dataset for bootstrapping the PII model. All values are synthetic.

Add labelled rows from your own corpus to train the model on other PII kinds or formats.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template placeholders: # is a digit, ~ a word, ^ a capitalised word and ¤ a random key.
# « and » delimit the PII span.
_PII_TEMPLATES = {
    "name": (
        "Mr. «^ ^»",
        "Mrs. «^»",
        "Ms «^ ^»",
        "Dr. «^ ^»",
        "Herr «^»",
        "Madame «^ ^»",
        "my name is «^ ^»",
        "Name: «^ ^»",
    ),
    "address": (
        "«### ^ Street»",
        "«## ^ ^ Avenue»",
        "at «#### ^ Road»",
        "to «# ^ Lane»",
    ),
    "local_phone": (
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "call «### ### ####»",
        "Tel: «#### ######»",
        "phone «###-####»",
    ),
    "spelt_email": (
        "«~ at ~ dot com»",
        "«~ [at] ~ [dot] org»",
        "«~(at)~.net»",
        "«~.~ (at) ~ (dot) com»",
    ),
    "national_id": ("«###-##-####»", "SSN: «###-##-####»", "passport «#########»"),
    "secret": (
        'token = "«¤»"',
        "password: «¤»",
        "key=«¤»",
        "Bearer «¤»",
        "SECRET = '«¤»'",
    ),
}
_NON_PII_TEMPLATES = (
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "at ##:##",
    "Version #.#.",
    "version #.",
    "^ ^ License, Version #.#",
    "^ ^ ^ ^ ^",
    "^. ^ ^",
    "~. ^ ~",
    "^: ^ ^",
    "~ is ^ ^",
    "~ ~ ~",
    "Copyright (c) #### ^ ^",
    "$#,###.##",
    "### ### ~",
    "pages ###-###",
    "(####)",
    "####-####",
    "order #########",
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "###.##.###.###",
    "###.###.###.###",
    "##.###.#.##",
    "commit ¤",
    '~ = "~"',
    "the key is ~",
    "the name of ~",
    "~ at ~ ~",
    "~ at ~. ^",
    "at ^ ^",
    "down the road",
    "call ~",
    "### ms ~ ~",
    "miss ~",
    "ms dr ~",
    "https://~.com/~/####",
    "~.##@~#.~.com",
    "~ | ~ | ~",
)
_WORD_ENDINGS = (",", ",", ".", ".", ".\n", "!", "?", ":", ";", "...", ")", " -", "'s")


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.choice((1, 2, 3, 4, 6, 7, 9, 22)))
    )


def _random_text(rng: random.Random) -> str:
    """Generate filler text with occasional case changes, repeated words or punctuation noise."""
    apply_case = rng.choice((str, str, str, str, str, str.upper, str.title))
    is_noisy, words = rng.random() < 0.1, []
    for _ in range(rng.randint(0, 3 if is_noisy else 7)):
        word = rng.choice(
            (_random_word(rng),) * 7 + (_random_word(rng).title(), "at", "is")
        )
        suffix = rng.choice(_WORD_ENDINGS) if rng.random() < 0.25 else ""
        suffix += is_noisy * 2 * rng.choice(string.punctuation)
        words += [apply_case(word) + suffix] * (
            5 if rng.random() < 0.04 and not is_noisy else 1
        )
    return " ".join(words).replace("\n ", "\n")


def _fill_template(template: str, rng: random.Random) -> str:
    alphabet = rng.choice(
        ("0123456789abcdef", "0123456789ABCDEF", string.printable[:62])
    )
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: _random_word(rng),
        "^": lambda: (_random_word(rng) + "a").title(),
        "¤": lambda: "".join(rng.choices(alphabet, k=rng.choice((10, 16, 32, 40, 64)))),
    }
    return re.sub("[#~^¤]", lambda match: generators[match[0]](), template)


def generate_pii_examples(
    spark: SparkSession, num_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate short texts and their ``spans`` (kind, start, end). Half are hard negatives."""
    rng, texts, spans = random.Random(seed), [], []
    for i in range(num_rows):
        kind = rng.choice(list(_PII_TEMPLATES))
        snippet = _fill_template(
            rng.choice(_PII_TEMPLATES[kind] if i % 2 else _NON_PII_TEMPLATES), rng
        )
        symbols = 2 * rng.choice(string.punctuation)
        separator = rng.choice(
            (
                f" {_random_word(rng)} ",
                f" {_random_word(rng)} ",
                ", ",
                ". ",
                "\n",
                f"{symbols} ",
            )
        )
        text = f"{_random_text(rng)} {snippet}{separator}{_random_text(rng)}".strip()
        texts.append(text.replace("«", "").replace("»", ""))
        spans.append([(kind, text.index("«"), text.index("»") - 1)] if i % 2 else [])
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    columns = {
        "text": pa.array(texts, pa.string()),
        "spans": pa.array(spans, pa.list_(span_type)),
    }
    return spark.createDataFrame(pa.table(columns))
