"""Helpers for generating small synthetic text corpora."""

import hashlib
import random

from tests.helpers import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ß".split()


def words(seed, n):
    """Generate `n` synthetic words, nearly all of them distinct."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=4)) for _ in range(n)]


def generate_text(seed, n=60):
    """Generate `n` words of synthetic text in ten-word sentences."""
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words(seed, n)))


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), n_edits), words(seed, 99)
    ):
        tokens[index] = word + "x"
    return " ".join(tokens)


def documents(spark, texts, partitions=3):
    """Build a DataFrame of the texts with sequential document IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        partitions
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row[0])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
