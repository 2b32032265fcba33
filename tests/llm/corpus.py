"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

_SYLLABLES = "ba ko mi ru sen tal vo ne dri pu lo gan fe shi wa zor".split()
_COMMON_WORDS = "the of and to in is that for".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Two  words\n\n",
    "1234 ... 5",
    "a\x00b   c d \x1c\x85 e",
    "İSTANBUL ΟΔΥΣΣΕΥΣ Straße é ﬁn 東京です 👩‍👩‍👧 \U0010ffff",
    "it's <|endoftext|> they'LL<|startoftext|>",
    "z" * 30_000,
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row id node size digest kind doc spans matches weight language print length a.b c`d"
).split()


def generate_words(rng: Random, num_words: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(num_words)]


def generate_prose(seed: int, num_words: int = 200) -> str:
    """Generate deterministic text in sentences of up to twelve words."""
    words = generate_words(Random(seed), num_words)
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> str:
    """Replace `num_edits` random words with unique tokens and return the joined text."""
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(48)}"
    return " ".join(words)


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with ids numbered from 0 by default."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return frame(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_columns]
        ),
    )


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[sort_key] is None, row[sort_key]))
