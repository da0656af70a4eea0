"""Test table storage and merges, including crash recovery at each step of a write."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.merge import insert_if_absent, upsert
from shopfloor.sources import tables
from shopfloor.sources.folders import Folder, Scratch, materialize, shared_folder
from shopfloor.sources.metastore import save_as_table
from shopfloor.sources.tables import DailyTable, MonthlyTable, Table
from tests.rows import parse_utc, collect_sorted, crashing, get_executed_plan

SCHEMA = "id int, time timestamp, version int"
JANUARY = parse_utc("2026-01-31 23:59")
FEBRUARY = parse_utc("2026-02-01")
MARCH = parse_utc("2026-03-15")
STORED_ROWS = [(1, JANUARY, 1), (2, FEBRUARY, 1), (3, MARCH, 1), (4, None, 1)]


@pytest.fixture
def reopen(spark, frame, tmp_path):
    """Seed a monthly table and return a function that reopens it, simulating a process restart."""
    MonthlyTable(spark, f"{tmp_path}/table", "time").append(frame(STORED_ROWS, SCHEMA))
    return lambda: MonthlyTable(spark, f"{tmp_path}/table", "time")


def list_parquet_files(table: Table, partition_dir: str = "") -> set[Path]:
    return set(Path(table.path, partition_dir).rglob("*.parquet"))


def test_table_is_plain_parquet_partitioned_by_utc_month(spark, reopen):
    months = collect_sorted(spark.read.parquet(reopen().path), "id", "stored_month")
    assert months == [(1, 202601), (2, 202602), (3, 202603), (4, 0)]


def test_read_period_prunes_partitions(reopen):
    df = reopen().read_period(FEBRUARY, MARCH)
    assert collect_sorted(df, "id") == [2]
    assert "202602" in get_executed_plan(df).partition("PartitionFilters")[2]


def test_empty_batch_is_noop(frame, reopen):
    table = reopen()
    original_files = list_parquet_files(reopen())
    table.append(frame([], SCHEMA))
    table.rewrite(frame([], SCHEMA))
    upsert(table, frame([], SCHEMA), ["id"])
    assert list_parquet_files(table) == original_files


def test_failed_batch_leaves_table_unchanged(spark, reopen):
    failing_df = spark.range(5, 9, numPartitions=4).select(
        F.col("id").cast("int"),
        F.lit(MARCH).alias("time"),
        F.when(F.col("id") == 8, F.raise_error(F.lit("bad row")))
        .otherwise(1)
        .alias("version"),
    )
    with pytest.raises(Exception, match="bad row"):
        reopen().append(failing_df)
    assert reopen().high_water_mark("time") == MARCH
    assert collect_sorted(reopen().read()) == STORED_ROWS


def test_next_writer_completes_interrupted_append(frame, reopen):
    new_rows = [(5, JANUARY, 1), (6, MARCH, 1), (7, parse_utc("2026-04-02"), 1)]
    with crashing(Folder, "rename", after_calls=1):
        reopen().append(frame(new_rows, SCHEMA))
    assert reopen().high_water_mark("time") == parse_utc("2026-04-02")
    assert collect_sorted(reopen().read()) == STORED_ROWS + new_rows


def test_upsert_rewrites_only_affected_partitions(frame, reopen):
    table = reopen()
    january_files = list_parquet_files(reopen(), "stored_month=202601")
    upsert(table, frame([(3, FEBRUARY, 2), (4, FEBRUARY, 2)], SCHEMA), ["id"])
    assert collect_sorted(reopen().read()) == [
        *STORED_ROWS[:2],
        (3, FEBRUARY, 2),
        (4, FEBRUARY, 2),
    ]
    assert list_parquet_files(table, "stored_month=202601") == january_files
    assert table.high_water_mark("time") == FEBRUARY


def test_upsert_of_new_keys_preserves_existing_files(frame, reopen):
    table = reopen()
    original_files = list_parquet_files(reopen())
    upsert(table, frame([(5, MARCH, 1)], SCHEMA), ["id"])
    assert list_parquet_files(table) > original_files


@pytest.mark.parametrize("step", [(tables, "_overwrite"), (Folder, "rename")])
@pytest.mark.parametrize("calls_done", [0, 1])
def test_interrupted_upsert_does_not_lose_or_duplicate_row_moved_between_partitions(
    frame, reopen, step, calls_done
):
    with crashing(*step, after_calls=calls_done):
        upsert(reopen(), frame([(1, MARCH, 2)], SCHEMA), ["id"])
    upsert(reopen(), frame([(3, MARCH, 2)], SCHEMA), ["id"])
    reopen().recover()
    assert collect_sorted(reopen().read()) == [
        (1, MARCH, 2),
        STORED_ROWS[1],
        (3, MARCH, 2),
        STORED_ROWS[3],
    ]


def test_daily_table_writes_one_file_per_day_and_upsert_rewrites_only_affected_file(
    spark, tmp_path
):
    time_col = F.timestamp_seconds(F.col("id") % 3 * 86_400 + F.col("id")).alias("time")
    df = spark.range(600, numPartitions=8).select(
        "id", time_col, F.lit(1).alias("version")
    )
    table = DailyTable(spark, f"{tmp_path}/table", "time")
    table.append(df)
    original_files = list_parquet_files(table)
    upsert(table, df.filter("id = 4").withColumn("version", F.lit(2)), ["id", "time"])
    assert len(original_files) == 3
    assert [
        file.parent.name for file in original_files - list_parquet_files(table)
    ] == ["stored_day=19700102"]
    assert collect_sorted(table.read().groupBy("version").count()) == [(1, 599), (2, 1)]


def test_batch_marker_and_rows_are_committed_atomically(frame, reopen):
    for step, is_committed in (("_commit", False), ("_apply", True)):
        with crashing(Table, step), reopen().stage(
            frame([(5, MARCH, 1)], SCHEMA)
        ) as staged:
            reopen().append_staged(staged, receipt="monday")
        assert reopen().has_receipt("monday") == is_committed
        assert reopen().count() == len(STORED_ROWS) + is_committed


def test_scratch_tables_are_deleted_on_replace_and_exit(spark):
    with Scratch(spark) as scratch:
        original_df = scratch.store("numbers", spark.range(3, numPartitions=1))
        replacement_df = scratch.store("numbers", original_df.filter("id > 0"))
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (original_df, replacement_df)
        ]
        assert ([file.exists() for file in files], collect_sorted(replacement_df)) == (
            [False, True],
            [1, 2],
        )
    assert not files[1].exists()


def test_upsert_replaces_row_only_with_newer_version(frame, reopen):
    upsert(
        reopen(),
        frame([(1, MARCH, 0), (2, MARCH, 1), (3, None, 2)], SCHEMA),
        ["id"],
        newest_by=["version"],
    )
    assert collect_sorted(reopen().read()) == [
        *STORED_ROWS[:2],
        (3, None, 2),
        STORED_ROWS[3],
    ]


def test_insert_if_absent_skips_existing_keys(frame, reopen):
    for _ in range(2):
        insert_if_absent(
            reopen(),
            frame([(1, MARCH, 9), (5, MARCH, 1), (5, MARCH, 1)], SCHEMA),
            ["id"],
        )
    assert collect_sorted(reopen().read()) == [*STORED_ROWS, (5, MARCH, 1)]


def test_save_as_table_creates_database_and_ignores_empty_input(spark, frame):
    for rows, mode in (
        (STORED_ROWS, "append"),
        (STORED_ROWS[:1], "overwrite"),
        (STORED_ROWS[1:2], "append"),
        ([], "overwrite"),
    ):
        save_as_table(frame(rows, SCHEMA), "gold.saved", mode)
    assert collect_sorted(spark.table("gold.saved")) == STORED_ROWS[:2]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
