"""The general operators against their plain counterparts, on rows with one very large group."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airledger.operators import ordered
from airledger.operators.bloom import build_filter, probe_filter
from airledger.operators.joins import (
    flag_new_keys,
    join_lookups_with_counts,
    join_lookups,
    lookup_join,
)
from airledger.operators.skew import hot_keys
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    collect_column,
    configured,
    get_final_plan,
    shuffles_of,
    collect_tuples,
)

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """A third of the rows have key 0, a sixth have none, and the others have a key each."""
    number = F.col("id")
    key = F.when(number % 3 == 0, 0).when(number % 6 != 1, number)
    return spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {"key": key, "v": number % 7}
    )


@pytest.fixture
def lookup(spark):
    """Narrower keys than the rows have, some of them twice and one null."""
    keys = spark.range(500).select(
        F.nullif(F.col("id") % 400, F.lit(5)).cast("int").alias("key")
    )
    return keys.withColumn("found", F.col("key") + 1)


def max_task_row_share(rows) -> float:
    """The share of the rows that the busiest task of the last stage produces."""
    sizes = Counter(
        rows.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_a_plain_join(skewed, lookup, as_if_large, how):
    assert_same_rows(
        lookup_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_join_that_keeps_unmatched_lookup_rows_is_refused(skewed, lookup):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(skewed, lookup, "key", "full")


def test_small_lookup_is_broadcast_and_a_large_one_is_not(skewed, lookup, request):
    assert "Exchange hashpartitioning" not in get_final_plan(
        lookup_join(skewed, lookup, "key")
    )
    request.getfixturevalue("as_if_large")
    assert "SortMergeJoin" in get_final_plan(lookup_join(skewed, lookup, "key"))


def test_no_task_gets_a_whole_hot_key_even_of_identical_rows(
    spark, skewed, lookup, as_if_large
):
    copies = skewed.select("key")
    once = lookup.distinct()
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert max_task_row_share(copies.join(once, "key", "left")) > 1 / 3
        assert max_task_row_share(join_lookups(copies, once)) < 1 / 5


def test_several_large_lookups_shuffle_the_rows_once(skewed, lookup, as_if_large):
    second = lookup.select(
        F.col("key").cast("long").alias("v"), F.col("found").alias("also")
    )
    joined = join_lookups(skewed, lookup, second)
    assert get_final_plan(joined).count("SortMergeJoin") == 1
    assert_same_rows(
        joined, skewed.join(lookup, "key", "left").join(second, "v", "left")
    )


def test_small_batch_meets_large_lookups_without_being_shuffled(spark, skewed):
    batch = skewed.filter("id < 200")
    numbers = spark.range(100_000).selectExpr("id", "-id")
    large = [numbers.toDF("key", "of_key"), numbers.toDF("v", "of_v")]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        joined = join_lookups(batch, *large)
        assert "Exchange hashpartitioning" not in get_final_plan(joined)
    assert_same_rows(joined, batch.selectExpr("*", "-key AS of_key", "-v AS of_v"))


def test_lookups_can_be_limited_to_some_rows(skewed, lookup):
    odd = F.col("id") % 2 == 1
    expected = (
        skewed.filter(odd)
        .join(lookup, "key", "left")
        .unionByName(skewed.filter(~odd), True)
    )
    assert_same_rows(join_lookups(skewed, lookup, where=odd), expected)


def test_counted_join_splits_a_hot_key_even_if_the_counts_are_few(
    spark, skewed, tmp_path
):
    rows = skewed.select("id", "v")
    wanted = F.col("id") == 1
    rows.groupBy("v").count().coalesce(1).write.parquet(str(tmp_path / "counts"))
    counts = spark.read.parquet(str(tmp_path / "counts"))
    large = spark.range(14_000).selectExpr("CAST(id % 7 AS INT) AS v", "id AS found")
    settings = LARGE_TABLE_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with configured(spark, settings | {"spark.sql.shuffle.partitions": "32"}):
        joined = join_lookups_with_counts(rows, large, counts, wanted)
        assert max_task_row_share(joined) < 1 / 3
    expected = (
        rows.filter(wanted).join(large, "v").unionByName(rows.filter(~wanted), True)
    )
    assert_same_rows(joined, expected)


def test_few_new_keys_are_found_without_shuffling_the_rows(spark, skewed):
    known = spark.range(5, NUM_ROWS).toDF("key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        flagged = flag_new_keys(skewed, known, "key", "new")
        assert "Exchange hashpartitioning" not in get_final_plan(flagged)
        assert set(collect_column(flagged.filter("new"), "key")) == {None, 0, 2, 4}
        assert flagged.count() == NUM_ROWS


def test_many_new_keys_are_found_without_shuffling_the_rows(spark, skewed):
    known = spark.range(0, NUM_ROWS, 4).select(F.col("id").cast("int").alias("key"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        flagged = flag_new_keys(skewed, known, "key", "new")
        assert "Exchange hashpartitioning" not in get_final_plan(flagged)
        assert_same_rows(
            flagged, skewed.selectExpr("*", "key IS NULL OR key % 4 != 0 AS new")
        )


def test_rows_that_a_large_lookup_lacks_stay_out_of_the_shuffle(
    spark, skewed, lookup, as_if_large
):
    with shuffles_of(spark, "v") as shuffled:
        joined = join_lookups(skewed, lookup, many_miss=True).toArrow()
    matching = skewed.filter("key < 400 AND key != 5").count()
    assert matching <= sum(shuffled) < 1.05 * matching
    assert_same_rows(joined, skewed.join(lookup, "key", "left"))


def test_an_overfull_screen_changes_no_result(
    spark, skewed, lookup, as_if_large, monkeypatch
):
    monkeypatch.setattr("airledger.operators.joins._SCREEN_BLOCKS", 1)
    joined = join_lookups(skewed, lookup, many_miss=True)
    assert_same_rows(joined, skewed.join(lookup, "key", "left"))
    expected = skewed.selectExpr("*", "key IS NULL OR key = 5 OR key >= 400 AS new")
    assert_same_rows(flag_new_keys(skewed, lookup, "key", "new"), expected)


def test_scans_of_sliced_groups_equal_plain_windows(spark, skewed, as_if_large):
    rows = skewed.dropna().withColumn("order", F.nullif("v", F.lit(3)))
    window = Window.partitionBy("key").orderBy("order", "id")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.withColumns(
        {
            "sum": F.coalesce(F.sum("order").over(before), F.lit(0)),
            "max": F.max("id").over(before),
            "all": F.sum("v").over(Window.partitionBy("key")),
        }
    )
    folds = {
        "sum": ordered.sum_before("order"),
        "max": ordered.max_before("id"),
        "all": ordered.group_sum("v"),
    }
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        hot = hot_keys(rows, ["key"])
        scanned = ordered.add_group_aggregates(
            rows, ["key"], ["order", "id"], folds, hot=hot
        )
        assert_same_rows(scanned, expected)
        assert (
            max_task_row_share(scanned) < 1 / 4 < 1 / 3 < max_task_row_share(expected)
        )
    paired = ordered.with_previous_row(rows, ["key"], ["order", "id"], ["v"], hot=hot)
    assert collect_tuples(paired, "id", "previous.v") == collect_tuples(
        rows.select("id", F.lag("v").over(window))
    )


def test_medians_are_exact_for_sliced_and_whole_groups(spark, as_if_large):
    dice = random.Random(2)
    rows = [(0, dice.randrange(900) / 4) for _ in range(1000)] + [
        (1, 5.0),
        (2, 1.0),
        (2, 4.0),
    ]
    values = defaultdict(list)
    for key, value in rows:
        values[key].append(value)
    frame = spark.createDataFrame(
        [*rows, (1, None), (3, None)], "key int, value double"
    )
    middles = ordered.compute_median_stats(
        frame, ["key"], "value", hot=hot_keys(frame, ["key"])
    )
    assert collect_tuples(middles) == [
        (
            key,
            len(v),
            statistics.mean(v),
            statistics.median_low(v),
            statistics.median_high(v),
        )
        for key, v in values.items()
    ]


def test_bloom_filter_has_no_false_negative_and_few_false_positives(spark):
    keys = spark.range(100_000).select(
        "id", F.format_string("2025_QA_%d", "id").alias("key")
    )
    bloom = build_filter(keys.filter("id < 50000"), "key")
    found = probe_filter(keys, "key", bloom, "maybe").filter("maybe")
    assert found.filter("id < 50000").count() == 50_000
    assert found.filter("id >= 50000").count() < 200
    assert bloom.count() < 50_000 / 12
