"""Test helpers for comparing results and running DuckDB reference queries on the same files."""

import inspect
import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airledger.operators.skew import HOT_KEY_SETTING
from airledger.schemas import LOADED_TABLES, ROSTER, Table
from airledger.sources import Tables

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    HOT_KEY_SETTING: "4",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def side_by_side(test: Callable) -> Callable:
    """Run a test's selected cases concurrently, since a single case uses only one core.

    Each case gets its own Spark session and ``tmp_path``. All other fixtures are shared.
    """
    parameters = inspect.signature(test).parameters
    futures = {}

    def run_case(request, **kwargs):
        def build_case_kwargs(case) -> dict:
            overrides = {
                "spark": kwargs["spark"].newSession(),
                "tmp_path": request.getfixturevalue("tmp_path_factory").mktemp("case"),
            }
            return {
                name: (kwargs | overrides | case.callspec.params)[name]
                for name in parameters
            }

        if not futures:
            with ThreadPoolExecutor(5) as pool:
                for case in request.session.items:
                    if case.function is run_case:
                        futures[case.nodeid] = pool.submit(
                            test, **build_case_kwargs(case)
                        )
        futures[request.node.nodeid].result()

    request_param = inspect.Parameter(
        "request", inspect.Parameter.POSITIONAL_OR_KEYWORD
    )
    run_case.__signature__ = inspect.Signature([request_param, *parameters.values()])
    return run_case


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dictionaries with timezone-naive UTC timestamps."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [
        {
            name: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in rows
    ]


def collect_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    records = collect_records(rows.select(list(columns)) if columns else rows)
    return sorted((tuple(row.values()) for row in records), key=_sort_key)


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in collect_tuples(df, column_name)]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring row and column order."""
    actual, expected = (
        sorted(
            (dict(sorted(row.items())) for row in collect_records(rows)),
            key=lambda row: _sort_key(row.values()),
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _close(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query on the folder's tables."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def snapshot_tables(source: Tables, *tables: Table) -> dict[Table, list[dict]]:
    """Collect the given tables (the loaded tables by default), omitting roster creation times."""
    return {
        table: collect_records(
            source.read(table).drop(*(["created"] if table is ROSTER else []))
        )
        for table in tables or LOADED_TABLES
    }


def assert_matches_snapshot(
    source: Tables, expected: Mapping[Table, list[dict]]
) -> None:
    """Assert that the tables match a snapshot returned by ``snapshot_tables``."""
    for table, rows in snapshot_tables(source, *expected).items():
        assert_same_rows(rows, expected[table])


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_of(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    start_id = _get_last_execution_id(spark)
    yield plans
    queries = map(
        status_store.execution, range(start_id + 1, _get_last_execution_id(spark))
    )
    plans += [
        query.get().physicalPlanDescription() for query in queries if query.isDefined()
    ]


@contextmanager
def shuffles_of(spark: SparkSession, column_name: str) -> Iterator[list[int]]:
    """Yield a list, populated on exit with the row count of each shuffle containing the column."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []

    def to_list(scala_seq) -> list:
        return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq))

    start_id = _get_last_execution_id(spark)
    yield row_counts
    for execution_id in range(start_id + 1, _get_last_execution_id(spark)):
        if status_store.execution(execution_id).isEmpty():
            continue
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        pattern = rf"\) Exchange\nInput [^\n]*\b{column_name}#.*\nArguments: .*(\[plan_id=\d+\])"
        if exchange_ids := tuple(re.findall(pattern, plan)):
            metric_pairs = to_list(status_store.executionMetrics(execution_id).toSeq())
            metric_values = {pair._1(): pair._2() for pair in metric_pairs}
            row_counts += [
                int(metric_values.get(metric.accumulatorId(), "0").replace(",", ""))
                for node in to_list(status_store.planGraph(execution_id).allNodes())
                if node.name() == "Exchange" and node.desc().endswith(exchange_ids)
                for metric in to_list(node.metrics())
                if metric.name() == "shuffle records written"
            ]


def _get_last_execution_id(spark: SparkSession) -> int:
    spark.range(1).collect()
    spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .executionId()
    )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return actual == expected


def _sort_key(values) -> list:
    def value_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, value)

    return [value_key(value) for value in values]
