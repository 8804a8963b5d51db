"""Tests for the helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.llm.arrays import next_smaller, previous_smaller, sliding_min
from airledger.llm.blocks import iter_blocks
from airledger.llm.corpus import (
    join_on_doc_id,
    balanced_sample,
    select_texts,
    exclude_documents,
)
from airledger.llm.words import split_words
from tests.llm.corpora import create_documents, values
from tests.support import (
    assert_same_rows,
    collect_column,
    get_final_plan,
    collect_tuples,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 64, 100])
def test_nearest_smaller_and_sliding_min_match_brute_force(size):
    numbers = np.random.default_rng(size).integers(0, 9, size)
    smaller_indices = [np.flatnonzero(numbers < value) for value in numbers]
    expected_previous = [
        max(indices[indices < i], default=-1)
        for i, indices in enumerate(smaller_indices)
    ]
    expected_next = [
        min(indices[indices > i], default=size)
        for i, indices in enumerate(smaller_indices)
    ]
    assert (list(previous_smaller(numbers)), list(next_smaller(numbers))) == (
        expected_previous,
        expected_next,
    )
    assert list(sliding_min(numbers, 6)) == [
        min(numbers[i : i + 6]) for i in range(size - 5)
    ]


def test_split_words_preserves_offsets_and_hashes_case_insensitively():
    texts = ["İé 😀\N{NO-BREAK SPACE}Word\n", "", "word"]
    words = split_words(pa.array(texts))
    assert list(words.bounds) == [0, 3, 3, 4]
    assert list(zip(words.starts, words.ends)) == [(0, 2), (3, 4), (5, 9), (0, 4)]
    assert len(set(words.hashes)) == 3 and words.hashes[2] == words.hashes[3]


def test_iter_blocks_limits_size_without_splitting_texts():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (600, 600, 5_000, 600, 0, 0)]}
    )
    assert [len(block) for block in iter_blocks([batch], block_bytes=1_200)] == [
        2,
        1,
        2,
        1,
    ]


def test_select_texts_replaces_invalid_utf8(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_tuples(select_texts(docs)) == [(1, "a\N{REPLACEMENT CHARACTER}b")]


def test_joins_distinguish_ids_that_collide_in_bitmap_prefilter(spark, as_if_large):
    ids = [-(2**63), -1, 5, 6, 5 + 2**26, 2**63 - 1]
    docs = create_documents(spark, dict.fromkeys(ids, "text"))
    annotations_df = spark.createDataFrame(
        [(-1, "a"), (5, "b"), (7, "c")], "doc_id long, note string"
    )
    notes = values(join_on_doc_id(select_texts(docs), annotations_df), "note")
    assert notes == dict.fromkeys(ids) | {-1: "a", 5: "b"}
    filtered_df = exclude_documents(docs, annotations_df)
    assert filtered_df.columns == docs.columns and collect_column(
        filtered_df, "doc_id"
    ) == [ids[0], *ids[3:]]


def test_balanced_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    label = F.when(F.col("id") < 5, "rare").when(F.col("id") > 9, "common")
    df = spark.range(5_000).select(F.col("id").alias("doc_id"), label.alias("label"))
    sample = collect_tuples(balanced_sample(df, "label", 100))
    assert 70 <= len(sample) <= 100 and [row[1] for row in sample[4:6]] == [
        "rare",
        "common",
    ]
    assert collect_tuples(balanced_sample(df.repartition(7), "label", 100)) == sample
    with pytest.raises(ValueError, match="different values"):
        balanced_sample(df, "doc_id", 100)


@pytest.mark.parametrize(("count", "scans"), [(40, 2), (400, 1)])
def test_join_skips_saturated_bitmap_prefilter(
    spark, as_if_large, monkeypatch, count, scans
):
    monkeypatch.setattr("airledger.llm.corpus._SCREEN_SLOTS", 2)
    docs = spark.range(1_000).toDF("doc_id")
    annotations_df = spark.range(count).selectExpr("id * 2 AS doc_id", "id AS finding")
    joined_df = join_on_doc_id(docs, annotations_df)
    assert get_final_plan(joined_df).count("Range (0, 1000") == scans
    assert_same_rows(joined_df, docs.join(annotations_df, "doc_id", "left"))
