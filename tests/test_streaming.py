"""Tests that streaming output matches a single batch run across restarts, replays and micro-batches."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from costward import commands
from costward.duckdb_sql import load_query_sql
from costward.operators import bursts
from costward.schema import CORE_COLUMNS, NPI, STATE
from costward.sources.dataset import stream_table
from costward.sources.tables import processed_table
from costward.streaming import loads, notifications, providers
from costward.workspace import shared_folder
from tests import awkward
from tests.builders import (
    HEADER,
    column,
    make_csv_line,
    append_table_file,
    make_event,
    make_lines,
    payload,
    record,
    make_revision,
    make_upload,
    write_file,
)
from tests.comparison import assert_matches_sql, assert_same_rows


def stored(table_factory):
    return lambda spark, output_dir: table_factory(spark, output_dir).read()


# Stream name -> (source table, output reader, query whose reference SQL defines the final output).
STREAMS = {
    "announced-uploads": (
        "arrival_events",
        loads.announced_load_report,
        loads.event_triggered_load,
    ),
    "hourly-verdicts": (
        "arrival_events",
        stored(notifications.hourly_verdict_table),
        notifications.stream_hourly_verdicts,
    ),
    "load-requests": (
        "arrival_events",
        stored(notifications.load_request_table),
        notifications.stream_notification_dedup,
    ),
    "delivery-bursts": (
        "arrival_events",
        notifications.read_bursts,
        notifications.stream_delivery_sessions,
    ),
    "state-totals": (
        "provider_raw",
        stored(providers.state_total_table),
        providers.stream_state_cost_totals,
    ),
    "revisions": (
        "provider_revisions",
        stored(providers.current_revision_table),
        providers.stream_revision_upsert,
    ),
    "outlier-alerts": (
        "provider_revisions",
        stored(providers.alert_table),
        providers.stream_outlier_alerts,
    ),
}


def delete_last_commit(progress_dir):
    """Delete the latest checkpoint commit to simulate a crash right after the last batch was written."""
    commits_dir = progress_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_replays_and_batch_boundaries_do_not_affect_output(
    spark, tmp_path, name
):
    source_table, read_result, query = STREAMS[name]
    data_dir = tmp_path / "data"
    output_dir = f"{tmp_path}/output"
    progress_dir = tmp_path / "progress"
    tables = awkward.make_tables()
    rows = tables.pop(source_table)
    for table_name, static_rows in tables.items():
        append_table_file(data_dir, table_name, static_rows)

    def run_stream():
        commands.follow(
            spark, name, str(data_dir), output_dir, str(progress_dir), files_per_batch=1
        ).awaitTermination()

    append_table_file(data_dir, source_table, rows[0::3])
    append_table_file(data_dir, source_table, rows[1::3])
    run_stream()
    delete_last_commit(progress_dir)
    append_table_file(data_dir, source_table, rows[2::3])
    run_stream()
    assert_matches_sql(
        read_result(spark, output_dir), load_query_sql(query), str(data_dir)
    )


def test_small_batches_in_new_stream_limit_write_amplification_and_clean_up_rdd_checkpoints(
    spark, tmp_path
):
    output_dir = tmp_path / "output"

    def run_stream(stream_name, batches):
        for rows in batches:
            append_table_file(tmp_path / stream_name, "provider_revisions", rows)
        revisions_df = stream_table(
            spark, f"{tmp_path}/{stream_name}", "provider_revisions", 1
        )
        progress_dir = f"{tmp_path}/{stream_name}/progress"
        providers.start_revision_stream(
            revisions_df, str(output_dir), progress_dir
        ).awaitTermination()

    def list_rdd_checkpoints():
        return set(Path(urlsplit(shared_folder(spark)).path).rglob("rdd-*"))

    checkpoints_before = list_rdd_checkpoints()
    run_stream("first", [[make_revision(npi, 0, npi=npi) for npi in range(5_000)]])
    run_stream(
        "second",
        [
            [make_revision(9_000 + npi, 1, npi=npi) for npi in range(n, 160, 8)]
            for n in range(8)
        ],
    )
    current_df = providers.current_revision_table(spark, str(output_dir)).read()
    assert column(current_df, "revision_id") == [
        *range(160, 5_000),
        *range(9_000, 9_160),
    ]
    assert (
        sum(pq.read_metadata(file).num_rows for file in output_dir.rglob("*.parquet"))
        <= 5_000 + 400
    )
    assert len(list(output_dir.glob("*=*"))) == 2
    assert list_rdd_checkpoints() <= checkpoints_before


def test_upload_listed_after_its_notification_is_loaded_exactly_once(spark, tmp_path):
    def run_stream():
        dirs = (str(tmp_path), f"{tmp_path}/output", f"{tmp_path}/progress")
        commands.follow(spark, "announced-uploads", *dirs).awaitTermination()
        return loads.announced_load_report(spark, dirs[1]).collect()

    notification = [make_event(1, payload(record("a.csv")))]
    append_table_file(tmp_path, "landing_files", [])
    append_table_file(tmp_path, "landing_lines", make_lines(1, HEADER, make_csv_line()))
    append_table_file(tmp_path, "arrival_events", notification)
    assert run_stream() == []
    append_table_file(tmp_path, "landing_files", [make_upload(1, "a.csv")])
    assert run_stream() == [(1, "a.csv", "SUCCEEDED", 1, 0)]
    append_table_file(tmp_path, "arrival_events", notification)
    assert run_stream() == [(1, "a.csv", "SUCCEEDED", 1, 0)]


def test_landing_files_are_ingested_exactly_once_with_columns_mapped_by_header(
    spark, tmp_path, setting
):
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/output"
    progress_dir = tmp_path / "progress"
    reversed_columns = CORE_COLUMNS[::-1]
    setting("spark.sql.files.maxPartitionBytes", "2000")

    def run_stream():
        loads.start_landing_folder_stream(
            spark, str(landing_dir), output_dir, str(progress_dir)
        ).awaitTermination()
        return processed_table(spark, output_dir).read().select(NPI, STATE).collect()

    csv_lines = [make_csv_line(npi=npi) for npi in range(100)]
    write_file(landing_dir / "main/long.csv", HEADER, *csv_lines, HEADER)
    write_file(
        landing_dir / "main/narrow.csv",
        ",".join(CORE_COLUMNS[1:]),
        make_csv_line(CORE_COLUMNS[1:]),
    )
    write_file(landing_dir / "main/wrong.CSV", HEADER, make_csv_line())
    write_file(landing_dir / "main/empty.csv")
    expected = [(None, STATE.title()), *((npi, "CA") for npi in range(100))]
    assert_same_rows(run_stream(), expected)

    delete_last_commit(progress_dir)
    reordered_line = make_csv_line(reversed_columns, npi=100, state="06")
    write_file(landing_dir / "b/_next.csv", ",".join(reversed_columns), reordered_line)
    hidden_files = ["b/_late/a.csv", "b/.x.csv", "_b/ok/a.csv", "_k=1/_v=2.csv"]
    for name in hidden_files:
        write_file(landing_dir / name, HEADER, make_csv_line(npi=101))
    expected += [(100, "06"), *[(101, "CA")] * len(hidden_files)]
    assert_same_rows(run_stream(), expected)
    assert_same_rows(run_stream(), expected)
    log_df = loads.ingested_file_log(spark, output_dir).read()
    assert column(log_df, "status") == ["FAILED", *["SUCCEEDED"] * 6]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/output"
    landing_dir.mkdir()
    query = loads.start_landing_folder_stream(
        spark,
        str(landing_dir),
        output_dir,
        f"{tmp_path}/progress",
        interval="100 milliseconds",
    )
    try:
        for npi, name in enumerate(["_first.csv", "second.csv"]):
            write_file(tmp_path / name, HEADER, make_csv_line(npi=npi))
            (tmp_path / name).rename(landing_dir / name)
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert column(processed_table(spark, output_dir).read(), NPI) == [0, 1]


def test_late_event_merges_adjacent_bursts_without_recomputing_others(
    spark, tmp_path, monkeypatch
):
    def process_arrivals(*arrivals):
        rows = [
            make_event(seconds, payload(record(key)), seconds)
            for key, seconds in arrivals
        ]
        append_table_file(tmp_path, "arrival_events", rows)
        events_df = stream_table(spark, str(tmp_path), "arrival_events")
        notifications.start_delivery_burst_stream(
            events_df, f"{tmp_path}/output", f"{tmp_path}/progress"
        ).awaitTermination()
        bursts_df = notifications.read_bursts(spark, f"{tmp_path}/output")
        return bursts_df.select("folder", "record_count", "file_count").collect()

    initial_bursts = process_arrivals(("d/a.csv", 0), ("d/a.csv", 3600), ("e/a.csv", 1))
    assert_same_rows(initial_bursts, [("d", 1, 1), ("d", 1, 1), ("e", 1, 1)])
    assert_same_rows(process_arrivals(("d/b.csv", 1800)), [("d", 3, 2), ("e", 1, 1)])

    process_arrivals(*((f"d/{day}.csv", 86_400 * day) for day in range(1, 50)))
    find_bursts, input_row_counts = bursts.bursts, []

    def bursts_spy(arrivals_df, by):
        input_row_counts.append(arrivals_df.count())
        return find_bursts(arrivals_df, by)

    monkeypatch.setattr(bursts, "bursts", bursts_spy)
    assert process_arrivals(("d/more.csv", 86_400 * 30 + 5)).count(("d", 2, 2)) == 1
    assert input_row_counts == [2]
