"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that collide with the operators' output and intermediate columns, or that need escaping.
CLASHING_COLUMNS = (
    "key row result found kept Score matches n_words spans shard slot id group start value count"
    " recipe serial draw ids features prediction word x0 load nth digest _slice odd.name"
).split()


def make_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"e{seed}x{i}"] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return make_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, matching `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


LONG_TEXT = make_text(1, 30_000)

# Null, blank, very long and duplicate texts; null, duplicate and negative ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "!!! 123 ???"),
    (5, "One"),
    (6, "one"),
    (7, "Ünï cödé 漢字 🚀 İ é \x00 it's <|endoftext|>"),
    (8, LONG_TEXT),
    (9, f"{LONG_TEXT} and an end"),
    (10, "x" * 50_000),
    (11, "again " * 300),
    (12, "again " * 200),
    (13, make_text(2, 70)),
    (13, make_text(2, 70)),
    (14, make_text(3, 70)),
    (14, make_text(2, 70)),
    (None, make_text(3, 70)),
    (None, make_text(4, 70)),
    (None, None),
    (-(2**62), make_text(5, 70)),
    (2**62, make_text(5, 70).replace(" ", "\n ")),
]
