"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from triplake.schemas import LONG, STRING, local_frame, schema_of

DOCUMENTS_SCHEMA = schema_of(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "naïve 茶碗 😀 İK",
    "\n\nfirst\r\n\nfirst\r\n last ",
]

_SYLLABLES = [
    onset + rime
    for onset in "b c d f g l m n p r s t v ch st".split()
    for rime in "a e i o an er in".split()
]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: object = 0) -> str:
    """Generate one line of random pseudo-words. Different seeds give texts with no passages in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: str = "x") -> str:
    """Append ``suffix`` to the words at the given positions."""
    target_positions = set(positions)
    return " ".join(
        word + suffix if i in target_positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame with one row per text and, by default, ids starting at 0.

    ``columns`` overrides the default values; names outside the schema are added as string columns.
    """
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    schema = schema_of(
        DOCUMENTS_SCHEMA, **{name: STRING for name in columns if name not in defaults}
    )
    return local_frame(spark, zip(*(defaults | columns).values(), strict=True), schema)


def make_text_array(texts: Sequence[str]) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, as a Spark task would receive them."""
    return pa.array(["before'", *texts, "s after"], pa.string())[1:-1]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def make_shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_components(
    sets: Sequence[set], threshold_percent: int = 80
) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if left and 100 * len(left & right) >= threshold_percent * len(
                left | right
            ):
                min_label, max_label = sorted((labels[j], labels[i]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
