"""Test jobs that read uploaded files from a landing directory on disk."""

import pytest
from pyspark.sql import functions as F

from costward.plans import checked_load
from costward.plans.arrivals import run_file_validation
from costward.plans.checked_load import (
    bucket_table,
    load_status_table,
    run_checked_load,
)
from costward.plans.landing_checks import run_line_quarantine
from costward.plans.landing_loads import run_cost_reports, run_reload
from costward.schema import CORE_COLUMNS, NPI, OUTLIER, STATE
from costward.sources import folders
from costward.sources.catalog import create_scratch_database
from costward.sources.landing import copy_hidden_files, open_landing
from costward.sources.tables import ParquetTable
from tests.builders import HEADER, column, make_csv_line, write_file
from tests.comparison import assert_same_rows

REVERSED_COLUMNS = CORE_COLUMNS[::-1]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing área"
    write_file(
        landing_dir / "main/a.csv", HEADER, make_csv_line(npi=1, payment=2e6), "cut,off"
    )
    write_file(
        landing_dir / "main/year=2024/b +%20 (1).csv",
        "\ufeff" + ",".join(REVERSED_COLUMNS),
        make_csv_line(REVERSED_COLUMNS, npi=2, state="TX"),
        line_end="\r\n",
    )
    write_file(landing_dir / "main/header.csv", HEADER)
    write_file(landing_dir / "main/empty.csv")
    write_file(landing_dir / "main/c.CSV", HEADER, make_csv_line(npi=3))
    write_file(landing_dir / "partner/_d.csv", HEADER, make_csv_line(npi=4))
    write_file(landing_dir / "partner/_late/f.csv", HEADER)
    write_file(landing_dir / "partner/.g.csv", HEADER)
    write_file(landing_dir / "docs/empty.txt")
    write_file(landing_dir / "docs/e.csv.gz", "made-up bytes that are not gzip")
    return landing_dir


def failed_stage_by_bucket(report_df):
    return {row.bucket_name: row.failed_stage for row in report_df.collect()}


def test_validation_accepts_or_rejects_every_file(spark, landing, tmp_path):
    validation_df = run_file_validation(spark, str(landing), f"{tmp_path}/verdicts")
    assert {row.object_key: row.reason for row in validation_df.collect()} == {
        "a.csv": "ok",
        "year=2024/b +%20 (1).csv": "ok",
        "header.csv": "ok",
        "_d.csv": "ok",
        "_late/f.csv": "ok",
        ".g.csv": "ok",
        "empty.csv": "empty",
        "c.CSV": "invalid_type",
        "empty.txt": "invalid_type",
        "e.csv.gz": "invalid_type",
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/verdicts/list=rejected")
    assert column(rejected_df, "status_code") == [400] * 4


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_line_numbers_are_consecutive_across_blocks(
    spark, tmp_path, monkeypatch, line_end
):
    lines = [f"line {i}" if i % 7 else "" for i in range(1, 2001)]
    write_file(tmp_path / "long.csv", *lines, line_end=line_end)
    monkeypatch.setattr(folders, "BLOCK_BYTES", 101)
    lines_df = open_landing(spark, str(tmp_path)).lines
    assert_same_rows(
        lines_df.select("line_no", "line_text").collect(), enumerate(lines, start=1)
    )


def test_empty_landing_directory_produces_no_runs(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert run_checked_load(spark, f"{tmp_path}/landing", f"{tmp_path}/out").isEmpty()


def test_malformed_lines_are_quarantined_with_line_numbers(spark, landing, tmp_path):
    run_line_quarantine(spark, str(landing), f"{tmp_path}/quarantine")
    (quarantined_row,) = (
        spark.read.parquet(f"{tmp_path}/quarantine").drop("file_id").collect()
    )
    assert tuple(quarantined_row) == (3, "too_few_fields", None, "cut,off")


def test_cost_reports_are_idempotent_and_list_rejected_files(spark, landing):
    write_file(
        landing / "main/narrow.csv",
        ",".join(CORE_COLUMNS[1:]),
        make_csv_line(CORE_COLUMNS[1:]),
    )
    database, output_path = create_scratch_database(spark, "test")
    for _ in range(2):
        reports_df = run_cost_reports(spark, str(landing), database, output_path)
        assert_same_rows(
            reports_df.collect(),
            [
                ("specialties", 1, "Family Care", 3, 666733.33, 2000200.0),
                ("states", 1, "CA", 2, 1000050.0, 2000100.0),
                ("states", 2, "TX", 1, 100.0, 100.0),
            ],
        )
    (rejected_file,) = spark.table(f"{database}.refused_files").collect()
    assert (rejected_file.object_key, rejected_file.missing_columns) == (
        "narrow.csv",
        [NPI],
    )


def test_reload_removes_stale_rows_of_replaced_file(spark, landing, tmp_path):
    output_path = f"{tmp_path}/processed"
    run_reload(spark, str(landing), output_path)
    write_file(
        landing / "main/year=2024/b +%20 (1).csv",
        HEADER,
        make_csv_line(npi=9, state="NY"),
    )
    run_reload(spark, str(landing), output_path)
    output_df = spark.read.parquet(output_path).select(NPI, STATE)
    assert_same_rows(output_df.collect(), [(1, "CA"), (4, "CA"), (9, "NY")])


def test_only_successful_runs_overwrite_previous_output(spark, landing, tmp_path):
    output_path = f"{tmp_path}/out"
    assert_same_rows(
        run_checked_load(spark, str(landing), output_path).collect(),
        [
            ("main", "SUCCEEDED", None, 3, 2, 2, 1),
            ("partner", "SUCCEEDED", None, 3, 0, 1, 0),
            ("docs", "FAILED", "validation", 0, 2, 0, 0),
        ],
    )
    write_file(landing / "partner/_d.csv", "a;b", "1;2")
    write_file(landing / "main/a.csv", HEADER, make_csv_line(npi=5))
    report_df = run_checked_load(spark, str(landing), output_path)
    assert failed_stage_by_bucket(report_df) == {
        "main": None,
        "partner": "load",
        "docs": "validation",
    }
    assert column(bucket_table(spark, output_path, "main").read(), NPI) == [2, 5]
    assert column(bucket_table(spark, output_path, "partner").read(), NPI) == [4]
    assert column(spark.read.parquet(output_path), "bucket_name") == [
        "main",
        "main",
        "partner",
    ]
    assert load_status_table(spark, output_path).read().count() == 6


@pytest.mark.parametrize(
    "flag_of_partner_row, stage",
    [
        (lambda: F.raise_error("made-up failure"), "load"),
        (lambda: F.lit(True), "quality_check"),
    ],
    ids=["error", "wrong flag"],
)
def test_bucket_failure_does_not_affect_other_runs(
    spark, landing, tmp_path, monkeypatch, flag_of_partner_row, stage
):
    original_clean = checked_load.clean_for_load
    faulty_flag = F.when(F.col(NPI) == 4, flag_of_partner_row()).otherwise(
        F.col(OUTLIER)
    )
    monkeypatch.setattr(
        checked_load,
        "clean_for_load",
        lambda df, keep: original_clean(df, keep).withColumn(OUTLIER, faulty_flag),
    )
    report_df = run_checked_load(spark, str(landing), f"{tmp_path}/out")
    assert failed_stage_by_bucket(report_df) == {
        "main": None,
        "partner": stage,
        "docs": "validation",
    }
    assert column(spark.read.parquet(f"{tmp_path}/out"), NPI) == [1, 2]


def test_jvm_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command[0] == "c")
        return original_send_command(command, *args, **kwargs)

    def count_jvm_calls(num_files):
        landing_dir = tmp_path / str(num_files)
        for i in range(num_files):
            write_file(landing_dir / f"_bucket/.{i % 7}/_{i}.csv", HEADER)
        calls.clear()
        assert open_landing(spark, str(landing_dir)).lines.count() == num_files
        copy_hidden_files(spark, str(landing_dir), f"{landing_dir} copies")
        assert len(list(tmp_path.glob(f"{num_files} copies/*.csv"))) == num_files
        return sum(calls)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert count_jvm_calls(1) >= count_jvm_calls(500)


def test_unreadable_file_fails_only_its_bucket(spark, landing, tmp_path, monkeypatch):
    original_list_files = folders.Folder.list_files

    def list_then_delete_file(folder, spark):
        listing = original_list_files(folder, spark)
        (landing / "partner/_d.csv").unlink()
        return listing

    monkeypatch.setattr(folders.Folder, "list_files", list_then_delete_file)
    report_df = run_checked_load(spark, str(landing), f"{tmp_path}/out")
    assert failed_stage_by_bucket(report_df) == {
        "main": None,
        "partner": "load",
        "docs": "validation",
    }
    status_df = load_status_table(spark, f"{tmp_path}/out").read()
    assert "_d.csv" in status_df.filter("bucket_name = 'partner'").first().message


def test_missing_landing_directory_reports_validation_failure(spark, tmp_path):
    report_df = run_checked_load(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")
    assert failed_stage_by_bucket(report_df) == {None: "validation"}


def test_failure_affecting_all_buckets_is_not_retried(
    spark, landing, tmp_path, monkeypatch
):
    attempts = []

    def raise_disk_full(*args):
        attempts.append(args)
        raise OSError("made-up full disk")

    for method in ("stage", "check_writable"):
        monkeypatch.setattr(ParquetTable, method, raise_disk_full)
    report_df = run_checked_load(spark, str(landing), f"{tmp_path}/out")
    assert failed_stage_by_bucket(report_df) == {
        "main": "load",
        "partner": "load",
        "docs": "validation",
    }
    assert len(attempts) == 2
