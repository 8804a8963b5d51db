"""Helpers for aligning schemas and for creating and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def align_to_schema(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Select and cast the given columns in order. Extra ones are dropped; missing ones are null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {dtype.simpleString()}) `{name}`"
            for name, dtype in column_types.items()
        )
    )


def create_empty_df(
    spark: SparkSession, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return align_to_schema(spark.range(0).select(), column_types).filter(F.lit(False))


def create_small_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    return spark.createDataFrame(pa.table(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
