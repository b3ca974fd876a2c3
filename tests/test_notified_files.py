"""Tests for notification-driven ingestion, using synthetic files on disk and simulated failures."""

import pytest

from costward import commands
from costward.schema import NPI
from costward.sources.folders import Folder
from costward.streaming.increments import IncrementalTable
from costward.streaming.notified_files import file_status_table, notified_row_table
from tests.builders import (
    HEADER,
    column,
    make_csv_line,
    append_table_file,
    make_event,
    payload,
    record,
    write_file,
)


@pytest.fixture
def announce(spark, tmp_path):
    """Provide a function that emits an event per key, runs the job, and returns failures and loaded NPIs."""
    dir_names = ("arrival_events.parquet", "landing", "out", "progress")
    dirs = [f"{tmp_path}/{name}" for name in dir_names]

    def notify_and_load(*keys):
        if keys:
            append_table_file(
                tmp_path,
                "arrival_events",
                [make_event(0, payload(record(key))) for key in keys],
            )
        commands.load_notified(spark, *dirs).awaitTermination()
        status_df = (
            file_status_table(spark, dirs[2]).read().select("object_key", "failure")
        )
        return dict(status_df.collect()), column(
            notified_row_table(spark, dirs[2]).read(), NPI
        )

    return notify_and_load


def test_each_failure_is_recorded_without_blocking_other_files(
    tmp_path, announce, monkeypatch
):
    bucket = tmp_path / "landing/main"
    for npi, key in enumerate(
        ["_a %20/.b.csv", "unannounced.csv", "lost.csv", "../../secret.csv"]
    ):
        write_file(bucket / key, HEADER, make_csv_line(npi=npi))
    write_file(bucket / "narrow.csv", "a,b")
    write_file(
        bucket / "long state.csv",
        HEADER,
        make_csv_line(npi=8),
        make_csv_line(npi=9, state="X" * 300),
    )
    original_find_files = Folder.find_files

    def find_files_then_delete(folder, paths):
        files = original_find_files(folder, paths)
        (bucket / "lost.csv").unlink()
        return files

    monkeypatch.setattr(Folder, "find_files", find_files_then_delete)
    expected_failures = {
        "_a %20/.b.csv": None,
        "lost.csv": "read_error",
        "../../secret.csv": "not_found",
        "narrow.csv": "bad_header",
        "long state.csv": "write_error",
    }
    assert announce(*expected_failures, *expected_failures, "wrong.txt") == (
        expected_failures,
        [0],
    )


def test_late_file_is_loaded_exactly_once_after_job_failure(
    tmp_path, announce, monkeypatch
):
    write_file(tmp_path / "landing/main/a.csv", HEADER, make_csv_line(npi=1))
    assert announce("a.csv", "late.csv") == (
        {"a.csv": None, "late.csv": "not_found"},
        [1],
    )

    write_file(tmp_path / "landing/main/late.csv", HEADER, make_csv_line(npi=2))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(IncrementalTable, "add", None)
        announce()
    assert announce("a.csv", "late.csv") == ({"a.csv": None, "late.csv": None}, [1, 2])
