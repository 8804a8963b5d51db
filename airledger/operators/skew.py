"""Size estimation and hot-key detection, used to choose strategies for joins and ordered scans.

Placeholders such as ``TBA``, a hub airport or a missing copilot can each account for a third of
all rows. Shuffling on such a skewed key would send all of those rows to a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.operators.frames import create_small_df

HOT_KEY_SETTING = "spark.airledger.minHotKeyRows"
DEFAULT_MIN_HOT_KEY_ROWS = 5_000
_SPLITS_PER_PARTITION = 4

NUM_SPLITS_COLUMN = "_pieces"


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(df.sparkSession)


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count that a key must exceed before it can be split."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_MIN_HOT_KEY_ROWS)))


def hot_keys(
    df: DataFrame,
    *key_sets: Sequence[str],
    weight: Column | int = 1,
    counted: DataFrame | None = None,
) -> DataFrame | None:
    """Return the hash and split count of each hot key, or None if there are no hot keys.

    The target split size is a quarter of an average shuffle partition, and a key is hot if it has
    more rows than that. Each key set therefore has at most four hot keys per partition regardless
    of table size, so they are safe to collect and broadcast. All key sets are counted in one pass.

    Args:
        weight: the number of source rows each row represents, if ``df`` is pre-aggregated.
        counted: the source rows before aggregation, which may be large even if ``df`` is small.
    """
    spark = df.sparkSession
    if _estimate_input_bytes(
        df if counted is None else counted
    ) <= _get_broadcast_threshold(spark):
        return None
    total_splits = _SPLITS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hashes = [_key_hash(keys) for keys in key_sets]
    observation = Observation()
    hash_col = F.explode(F.array(hashes)) if len(hashes) > 1 else hashes[0]
    counts = dict(
        df.select(hash_col.alias("hash"), F.lit(weight).alias("weight"))
        .groupBy("hash")
        .agg(F.sum("weight").alias("count"))
        .observe(observation, F.sum("count").alias("total"))
        .filter(F.col("count") > get_min_hot_key_rows(spark))
        .orderBy(F.desc("count"))
        .take(total_splits * len(key_sets))
    )
    if not counts:
        return None
    rows_per_split = observation.get["total"] / len(key_sets) / total_splits
    splits = {
        key: math.ceil(n / rows_per_split)
        for key, n in counts.items()
        if n > rows_per_split
    }
    if not splits:
        return None
    return create_small_df(
        spark, _hot_hash=list(splits), **{NUM_SPLITS_COLUMN: list(splits.values())}
    )


def join_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, how: str
) -> DataFrame:
    """Broadcast join ``df`` to the result of ``hot_keys``. Null can also be a hot key."""
    return df.join(
        F.broadcast(hot_keys), _key_hash(keys) == F.col("_hot_hash"), how
    ).drop("_hot_hash")


def _key_hash(keys: Sequence[str]) -> Column:
    # A hash collision only causes a non-hot key to be split too, which does not affect results.
    return F.xxhash64(F.lit(",".join(keys)), *keys)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
