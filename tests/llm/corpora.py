"""Helpers for building test corpora. All generated words are synthetic."""

import random
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.scratch import materialize
from tests.support import collect_records

Texts = Mapping[int, str | None]

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "bit bucket class_id count kept n rank row score size slot spans a.b".split()
)


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoé"
) -> str:
    return " ".join(random_words(rng, num_words, alphabet))


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Apply ``num_edits`` random substitutions, insertions or deletions to a copy of ``words``."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_removed] = random_words(rng, num_added)
    return words


def with_edge_case_texts(texts: Sequence[str]) -> dict[int, str | None]:
    """Assign IDs from 0, then add null, empty, blank and very long texts with edge-case IDs."""
    edge_cases = {
        -(2**62): None,
        -2: "",
        -1: " \n\t",
        2**62: random_text(random.Random("long"), 60_000),
    }
    return dict(sorted((dict(enumerate(texts)) | edge_cases).items()))


def create_documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a multi-file documents table with dirty data that every operator must handle.

    Adds a duplicate row, a duplicate ID with null text, a row with a null ID, and extra columns.
    """
    rows = list(texts.items())
    for doc_id, text in [
        (doc_id, text) for doc_id, text in rows if text and text.strip()
    ][:1]:
        rows += [(doc_id, text), (doc_id, None), (None, text)]
    ids, contents = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"text": pa.array(contents, "string"), "doc_id": pa.array(ids, "int64")}
    )
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return materialize(
        spark.createDataFrame(table).select("*", *extra_columns).repartition(3),
        "corpus",
    )


def collect_by_id(df: DataFrame, key_column: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that IDs are unique."""
    records = collect_records(df)
    records_by_id = {row[key_column]: row for row in records}
    assert len(records_by_id) == len(records)
    return dict(sorted(records_by_id.items()))


def values(df: DataFrame, column: str) -> dict[int, object]:
    return {doc_id: row[column] for doc_id, row in collect_by_id(df).items()}


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    previous_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        current_row = [i]
        for right_item, diagonal, above in zip(right, previous_row, previous_row[1:]):
            current_row.append(
                min(
                    diagonal + (left_item != right_item), above + 1, current_row[-1] + 1
                )
            )
        previous_row = current_row
    return previous_row[-1]


def word_shingles(words: Sequence[str]) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
