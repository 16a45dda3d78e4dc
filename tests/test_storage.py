"""Tests for stored tables, report exports and the shared checkpoint directory."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caseflow.session import materialize, get_checkpoint_dir
from caseflow.sources.exports import export_report
from caseflow.sources.files import StorageDirectory
from caseflow.sources.stored import KeyedTable, StoredTable
from tests.support import assert_same_rows, rows_of, settings, values


def make_numbers(spark, *numbers: int):
    return values(spark, "n int", *((number,) for number in numbers))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_numbers(spark, 1, 2).repartition(2))
    with pytest.raises(PySparkException):
        table.replace(table.read().select((1 / (F.col("n") - 2)).alias("n")))
    assert rows_of(StoredTable(spark, str(tmp_path)).read()) == [(1,), (2,)]
    assert table.superseded() == [], "the unfinished write might still be running"
    table.replace(make_numbers(spark, 3))
    assert len(table.superseded()) == 2


def test_partition_overwrite_is_atomic_and_directories_match_table_contents(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), partition_by="org")

    def overwrite_partitions(orgs: list[str], *rows: tuple) -> None:
        table.replace_partitions(values(spark, "org string, n int", *rows), orgs)

    overwrite_partitions(
        ["a=b/c%", "007", "gone"], ("a=b/c%", 1), ("007", 2), ("gone", 5)
    )
    initial_dirs = table.folders()
    overwrite_partitions(["a=b/c%", "gone"], ("a=b/c%", 3), ("a=b/c%", 4))
    assert rows_of(table.read()) == [("007", 2), ("a=b/c%", 3), ("a=b/c%", 4)]
    assert rows_of(table.read(["007"])) == [("007", 2)]
    assert rows_of(spark.read.parquet(*table.folders())) == [(2,), (3,), (4,)]
    assert table.superseded() == initial_dirs[1:]
    assert len(list((tmp_path / "commits").glob("*.json"))) == 2
    table.replace(table.read().limit(0))
    assert (
        table.read().dtypes == [("org", "string"), ("n", "int")]
        and table.read().isEmpty()
    )


def test_append_is_idempotent_and_does_not_scan_commit_history(
    spark, tmp_path, monkeypatch
):
    for batch_id in (0, 1, 1, *range(2, 12)):
        StoredTable(spark, str(tmp_path)).append(
            make_numbers(spark, batch_id), f"batch-{batch_id}"
        )
    reopened_table = StoredTable(spark, str(tmp_path))
    files_read = set()
    with monkeypatch.context() as patch:
        patch.setattr(StorageDirectory, "list", None)
        patch.setattr(
            StorageDirectory,
            "read",
            lambda self, name, read=StorageDirectory.read: files_read.add(name)
            or read(self, name),
        )
        reopened_table.append(make_numbers(spark, 12), "batch-12")
    assert len(files_read) == 1
    assert rows_of(reopened_table.read()) == list(zip(range(13))) and rows_of(
        reopened_table.read_last_appended()
    ) == [(12,)]


def test_cleanup_deletes_only_superseded_directories_written_by_same_instance(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone else's file")
    previous_writer = StoredTable(spark, str(tmp_path))
    current_writer = StoredTable(spark, str(tmp_path))
    previous_writer.replace(make_numbers(spark, 1))
    previous_dirs = previous_writer.folders()
    for number in (2, 3):
        current_writer.replace(make_numbers(spark, number))
    current_writer.discard_own_superseded()
    assert current_writer.superseded() == previous_dirs
    assert sorted(map(str, (tmp_path / "data").iterdir())) == [
        *previous_dirs,
        *current_writer.folders(),
    ]
    assert (tmp_path / "notes.txt").exists()


def test_upsert_is_idempotent_and_rewrites_only_affected_partition(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            "key",
        )

    open_table().upsert(
        values(spark, "key int, n long", *((key, 1) for key in (None, *range(99)))), "a"
    )
    files_before = set(open_table().read().inputFiles())
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        table = open_table()
        for commit_label in "abbcd":
            table.upsert(values(spark, "key int, n long", (7, 1), (7, 1)), commit_label)
    assert (
        rows_of(table.read().filter("n > 1")) == [(7, 7)]
        and table.read().count() == 100
    )
    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) == len(files_after) == 8
        and len(files_before - files_after) == 1
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trip_preserves_values(spark, tmp_path, file_format):
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "'",
        "\x00",
        "﻿",
        "😀",
    ]
    texts = [
        None,
        "null",
        "long " * 50_000,
        *fragments,
        *map("".join, product(fragments, repeat=3)),
    ]
    rows = [
        (text, Decimal("-0.05"), datetime(2024, 3, 10, 2, 30, 0, 1)) for text in texts
    ]
    report_df = values(
        spark,
        "text string, amount decimal(15,2), at timestamp_ntz",
        *rows,
        (None, None, None),
    )
    assert_same_rows(
        export_report(report_df, str(tmp_path), file_format).rows, report_df
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_standard_reader_sees_only_latest_successful_export(
    spark, tmp_path, file_format
):
    (tmp_path / "_notes.txt").write_text("someone else's file")
    for numbers in (range(10), (1, 2, 3)):
        export = export_report(
            make_numbers(spark, *numbers), str(tmp_path), file_format
        )
    with pytest.raises(PySparkException):
        export_report(
            export.rows.select(1 / (F.col("n") - 2)), str(tmp_path), file_format
        )
    reader = (
        spark.read.schema("n int")
        .format(file_format)
        .options(header=True, recursiveFileLookup=True)
    )
    assert export.path == f"{tmp_path}/current"
    assert (
        rows_of(reader.load(export.path))
        == rows_of(reader.load(str(tmp_path)))
        == [(1,), (2,), (3,)]
    )
    assert (tmp_path / "_notes.txt").exists()


def test_export_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="format"):
        export_report(make_numbers(spark), str(tmp_path), "xlsx")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(make_numbers(spark, 1), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
