"""Tests for reading tables with their declared schemas and committing changes to a warehouse."""

import math
import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airledger import jobs, previews, streaming
from airledger.schemas import AIRCRAFT, BIGINT, RAW_LOG, SHEET, SHEET_KEY, STRING, Table
from airledger.scratch import CHECKPOINT_DIR_ENV_VAR, materialize, shared_folder
from airledger.sources import (
    Changeset,
    ConcurrentWriteError,
    ParquetFolder,
    SchemaError,
    Warehouse,
)
from airledger.sources.exports import scan_csv_keys
from airledger.sources.layout import conform_to_schema
from tests.logbooks import append_parquet_file, march
from tests.support import (
    assert_same_rows,
    collect_column,
    get_final_plan,
    collect_tuples,
)

NOTE = Table(
    "note",
    {"id": BIGINT, "text": STRING},
    key=("id",),
    partition_by="id",
    ids_per_partition=3,
)


@pytest.fixture
def store(spark, empty, tmp_path):
    return Warehouse(spark, tmp_path / "with space", empty)


def create_notes_df(spark, *rows):
    return spark.createDataFrame(rows, NOTE.schema).coalesce(1)


def append(store, *rows):
    changeset = Changeset(store)
    changeset.append(NOTE, create_notes_df(store.spark, *rows))
    return changeset.commit()


def test_conform_to_schema_accepts_aliases_different_case_and_narrower_types(
    spark, worked
):
    legs = ParquetFolder(spark, worked).read(RAW_LOG)
    source_df = legs.withColumn("landings", F.col("landings").cast("short")).withColumn(
        "start_hobbs", F.col("start_hobbs").cast("decimal(12, 4)")
    )
    source_df = source_df.withColumnsRenamed({**RAW_LOG.aliases, "ac": "AC"})
    assert conform_to_schema(source_df, RAW_LOG).dtypes == legs.dtypes
    assert_same_rows(conform_to_schema(source_df, RAW_LOG), legs)


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark):
    source_df = spark.createDataFrame([(Decimal("1.5"),)], "dev_id decimal(5, 1)")
    expected = r"aircraft_registration is missing; dev_id is decimal\(5,1\), not bigint"
    with pytest.raises(SchemaError, match=expected):
        conform_to_schema(source_df, AIRCRAFT)


def test_nan_becomes_null_in_raw_log_but_is_preserved_in_stored_rows(spark, worked):
    append_parquet_file(worked, SHEET, [{"id": 1, "hobbs_end": math.nan}])
    tables = ParquetFolder(spark, worked)
    assert collect_column(tables.read(RAW_LOG), "refuelling") == [None] * 4 + [
        0.0,
        120.0,
    ]
    assert math.isnan(tables.read(SHEET).first().hobbs_end)


def test_optional_column_is_read_even_if_missing_from_first_file(
    spark, worked, tmp_path
):
    legs = ParquetFolder(spark, worked).read(RAW_LOG).toArrow()
    table_dir = tmp_path / f"{RAW_LOG.name}.parquet"
    table_dir.mkdir()
    pq.write_table(legs.drop_columns("land_utc"), table_dir / "1.parquet")
    pq.write_table(legs, table_dir / "2.parquet")
    landing_times = collect_column(
        ParquetFolder(spark, tmp_path).read(RAW_LOG), "land_utc"
    )
    assert landing_times == [None] * 6 + sorted(legs["land_utc"].to_pylist())


def test_empty_table_directory_fails_batch_job_but_not_streaming_job(spark, tmp_path):
    (tmp_path / f"{RAW_LOG.name}.parquet").mkdir()
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        previews.preview_sheets(spark, str(tmp_path))
    assert streaming.stream_sheet_totals(spark, str(tmp_path)).isEmpty()


def test_date_partitioned_log_supports_partition_pruning_and_streaming(
    spark, worked, tmp_path
):
    legs = ParquetFolder(spark, worked).read(RAW_LOG)
    legs.write.partitionBy("leg_date").parquet(f"{tmp_path}/{RAW_LOG.name}.parquet")
    sheets = previews.preview_sheets(spark, str(tmp_path))
    assert re.search(r"PartitionFilters: \[[^]]*< 2025-03-12", get_final_plan(sheets))
    for job in (previews.preview_sheets, streaming.stream_sheet_totals):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, worked))


def test_csv_export_files_can_be_used_instead_of_export_table(spark, worked, tmp_path):
    export_path = tmp_path / "sheets.csv"
    large_doc_img = '"' + 'a;""' * 20_000 + '"'
    export_path.write_text(
        "id;flight_date;formatted_serial_number;doc_img\r\n"
        f'7;2025-03-01;"2025_AC-1_001";{large_doc_img}\r\n'
        '8;2025-02-29;"a;""b""";\r\n'
        "9;2025-03-05;2025_AC-9_002\r\n"
    )
    assert collect_tuples(scan_csv_keys(spark, str(export_path))) == [
        (7, "2025_AC-1_001", date(2025, 3, 1)),
        (8, 'a;"b"', None),
    ]
    new_legs = previews.new_legs_against_export(
        spark, worked, export_files=str(export_path)
    )
    assert collect_column(new_legs, SHEET_KEY) == ["2025_AC-2_7_B", "2025_AC-9_002"]
    existing_sheets = [
        {"id": day, SHEET_KEY: "2025_AC-1_001", "flight_date": march(day)}
        for day in (1, 2)
    ]
    append_parquet_file(worked, SHEET, existing_sheets)
    assert collect_column(
        jobs.delete_sheets(spark, worked, export_files=str(export_path)), "id"
    ) == [2]


def test_uncommitted_changes_are_visible_only_in_changeset(spark, store):
    append(store, (1, "a"), (2, "b"))
    changeset = Changeset(store)
    changeset.delete(NOTE, create_notes_df(spark, (1, None)).select("id"))
    changeset.append(NOTE, create_notes_df(spark, (3, "c")))
    changeset.update(
        NOTE, ["text"], lambda df: df.withColumn("text", F.repeat("text", 2))
    )
    pre_commit_df = store.read(NOTE)
    assert collect_tuples(changeset.read(NOTE)) == [(2, "bb"), (3, "cc")]
    assert collect_tuples(changeset.commit().rows(NOTE)) == [(3, "cc")]
    assert collect_tuples(Warehouse(spark, store.root, store.source).read(NOTE)) == [
        (2, "bb"),
        (3, "cc"),
    ]
    assert collect_tuples(pre_commit_df) == [(1, "a"), (2, "b")]


def test_update_rewrites_only_partitions_with_changed_values(spark, store):
    unaffected_files = set(append(store, (1, "a"), (2, None)).rows(NOTE).inputFiles())
    affected_files = set(append(store, (3, "c"), (4, "d")).rows(NOTE).inputFiles())
    changeset = Changeset(store)
    changeset.update_from(
        NOTE, create_notes_df(spark, (1, "a"), (2, None), (3, None), (9, "unknown"))
    )
    changeset.commit()
    current_files = set(store.read(NOTE).inputFiles())
    assert unaffected_files < current_files and not affected_files & current_files
    assert collect_tuples(store.read(NOTE)) == [
        (1, "a"),
        (2, None),
        (3, None),
        (4, "d"),
    ]


@pytest.mark.parametrize("by", ["id", "text"])
def test_delete_rewrites_only_affected_partitions(spark, store, by):
    original_files = set(
        append(store, (-1, "a"), (1, "b"), (2, "c"), (None, "d"))
        .rows(NOTE)
        .inputFiles()
    )
    changeset = Changeset(store)
    changeset.delete(NOTE, create_notes_df(spark, (1, "b")).select(by))
    changeset.commit()
    replaced_files = original_files - set(store.read(NOTE).inputFiles())
    assert [Path(path).parent.name for path in replaced_files] == ["part=0"]
    assert collect_column(store.read(NOTE), "text") == ["a", "c", "d"]
    assert collect_column(
        store.read_near(NOTE, create_notes_df(spark, (-3, ""), (None, ""))), "text"
    ) == ["a", "d"]


def test_second_concurrent_writer_fails_and_commits_nothing(spark, store):
    second_writer = Warehouse(spark, store.root, store.source)
    append(store, (1, "first"))
    with pytest.raises(ConcurrentWriteError):
        append(second_writer, (1, "second"))
    second_writer.refresh()
    assert collect_tuples(second_writer.read(NOTE)) == [(1, "first")]


def test_job_does_not_modify_source_directory(spark, worked):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(worked).rglob("*")}

    original_mtimes = get_mtimes()
    assert jobs.load_sheets(spark, worked).count() == 3
    assert get_mtimes() == original_mtimes


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_falls_back_to_env_var_only_in_local_mode(monkeypatch):
    def resolve_shared_folder(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    monkeypatch.delenv(CHECKPOINT_DIR_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_folder("local[2]")
    monkeypatch.setenv(CHECKPOINT_DIR_ENV_VAR, "/scratch/")
    assert resolve_shared_folder("local[2]") == "/scratch"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            resolve_shared_folder(master)
