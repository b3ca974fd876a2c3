"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from costward.queries import find_queries
from costward.schema import NPI, PAYMENT
from tests.builders import (
    HEADER,
    audit,
    make_csv_line,
    make_event,
    make_lines,
    make_timestamp,
    payload,
    make_provider,
    record,
    make_revision,
    make_upload,
    write_dataset,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: find_queries()[name](
        spark, write_dataset(tmp_path, **tables)
    )


def make_landing_tables(*files):
    """Build landing tables with one accepted upload per list of lines, numbered from 1 by arrival."""
    numbered_files = list(enumerate(files, 1))
    return {
        "landing_files": [
            make_upload(file_id, f"{file_id}.csv", seconds=file_id)
            for file_id, _ in numbered_files
        ],
        "landing_lines": [
            line
            for file_id, lines in numbered_files
            for line in make_lines(file_id, *lines)
        ],
    }


def test_preview_returns_lowest_npis_in_order(run):
    result_df = run(
        "provider_preview",
        provider_raw=[make_provider(npi=npi) for npi in range(9, 0, -1)],
    )
    assert [row[NPI] for row in result_df.collect()] == [1, 2, 3, 4, 5]


def test_label_variants_map_to_most_frequent_spelling(run):
    rows = [
        make_provider(state=state) for state in ("CA", "CA", "CA", "ca ", "ca ", "TX")
    ]
    actual = run("label_variants", provider_raw=rows).collect()
    assert_same_rows(actual, [("state", "ca ", 2, 200.0, "CA")])


def test_drift_measures_share_of_rows_shifted_between_buckets(run):
    rows = [make_provider(year=2022)] + [
        make_provider(payment=payment) for payment in (100.0, 100.0, 1e4, None)
    ]
    actual = (
        run("release_drift", provider_raw=rows).filter("shifted_share > 0").collect()
    )
    assert_same_rows(actual, [(2023, PAYMENT, 0.25, 0.0, 0.5)])


def test_growth_components_sum_to_total_payment_change(run):
    rows = [
        make_provider(year=2022),
        make_provider(payment=200.0),
        make_provider(payment=200.0),
    ]
    rows += [
        make_provider(payment=70.0, services=2.0**31),
        make_provider(payment=-20.0),
    ]
    rows += [make_provider(specialty="New", year=2022, services=None)]
    rows += [make_provider(specialty="New", payment=5.0)]
    assert_same_rows(
        run("payment_growth_by_cause", provider_raw=rows).collect(),
        [
            ("Family Care", 2023, 350.0, 150.0, 0.0, 0.0, 150.0, 50.0),
            ("New", 2023, -95.0, 0.0, 0.0, 0.0, 0.0, -95.0),
        ],
    )


def test_provider_counts_as_redelivered_only_in_later_uploads(run):
    first_file, second_file = (
        [HEADER, *(make_csv_line(npi=npi) for npi in npis)]
        for npis in ([1, 1, 2], [2, 3])
    )
    actual = run(
        "redelivered_providers", **make_landing_tables(first_file, second_file)
    ).collect()
    assert_same_rows(actual, [(1, 3, 0, None), (2, 2, 1, 100.0)])


def test_daily_delay_percentiles_are_interpolated(run):
    events = [
        make_event(event_id, None, delay=delay)
        for event_id, delay in enumerate([0, 10, 110])
    ]
    (row,) = run("notification_delays", arrival_events=events).collect()
    assert (row.sent_on, row.event_count) == (date(2025, 1, 1), 3)
    quantiles = [row.median_seconds, row.p95_seconds, row.p99_seconds, row.max_seconds]
    assert quantiles == pytest.approx([10, 100, 108, 110])


def test_top_ten_ranking_deduplicates_providers(run):
    rows = [make_provider(npi=npi, payment=float(npi // 2)) for npi in range(1, 13)]
    rows += [
        make_provider(npi=1, payment=payment) for payment in (50.0, 60.0, math.nan)
    ]
    actual = (
        run("top_providers_per_state", provider_raw=rows).orderBy("position").collect()
    )
    assert [row[NPI] for row in actual] == [1, 12, 10, 11, 8, 9, 6, 7, 4, 5]
    assert actual[0][PAYMENT] == 60


def test_non_outlier_year_resets_outlier_streak(run):
    payment_by_year = {2019: 2e6, 2020: 5.0, 2021: 3e6, 2022: 4e6}
    rows = [
        make_provider(year=year, payment=payment)
        for year, payment in payment_by_year.items()
    ]
    actual = run(
        "persistent_outliers", provider_raw=[*rows, make_provider(npi=2, payment=9e6)]
    ).collect()
    assert_same_rows(actual, [(1, 4, 3, 2019, 2022, 2, 9e6)])


def test_provider_payments_are_compared_year_over_year(run):
    rows = [make_provider(npi=npi, year=2022) for npi in (1, 2)] + [
        make_provider(npi=4, year=2020)
    ]
    rows += [make_provider(npi=1, payment=2e6), make_provider(npi=3)]
    assert_same_rows(
        run("provider_payment_changes", provider_raw=rows).collect(),
        [
            (1, 100.0, 2e6, "up", 2e4, True),
            (2, 100.0, None, "gone", None, False),
            (3, None, 100.0, "new", None, False),
        ],
    )


def test_duplicate_files_require_same_lines_in_same_order(run):
    tables = make_landing_tables(["h", "a", "b"], ["h", "b", "a"], ["h", "a", "b"])
    assert_same_rows(
        run("duplicate_file_detection", **tables).collect(), [(3, "3.csv", 1, 3)]
    )


def test_duplicate_excess_sums_all_but_largest_payment(run):
    rows = [
        make_provider(),
        make_provider(),
        make_provider(payment=250.0),
        make_provider(year=2022),
        make_provider(npi=2),
    ]
    actual = run("duplicate_provider_audit", provider_raw=rows).collect()
    assert_same_rows(actual, [(1, 2023, 3, 2, 100.0, 250.0, 200.0)])


def test_schema_inference_uses_widest_type_per_column(run):
    actual = run(
        "csv_infer_schema",
        **make_landing_tables(["a,b,c,d", "1,1,1,", "2,1.5,N/A,", "x,y"]),
    ).collect()
    expected_columns = [
        ("a", "bigint", 2),
        ("b", "double", 2),
        ("c", "string", 2),
        ("d", None, 0),
    ]
    assert_same_rows(
        actual,
        [(1, position, *column) for position, column in enumerate(expected_columns, 1)],
    )


def test_header_drift_respects_field_boundaries_and_ignores_case_and_quoting(run):
    result_df = run(
        "header_drift_check",
        **make_landing_tables(["a,b"], ['"A",B'], ['"a,b"'], ['a"b']),
    )
    expected = [("a,b", 2), ('"a,b"', 1), ('"a""b"', 1)]
    assert_same_rows(result_df.select("layout", "file_count").collect(), expected)


def test_reconciliation_status_uses_first_record_of_each_event(run):
    keys_per_event = [["1.csv", "2.csv"], ["1.csv"], ["3.csv"]]
    events = [
        make_event(event_id, payload(*map(record, keys)))
        for event_id, keys in enumerate(keys_per_event)
    ]
    result_df = run(
        "notification_reconciliation",
        arrival_events=events,
        **make_landing_tables([], [], [], []),
    )
    expected = [(1, 2, 2, "repeated"), (2, 1, 0, "overlooked"), (3, 1, 1, "once")]
    assert_same_rows(
        result_df.drop("object_key").collect(), [*expected, (4, 0, 0, "unannounced")]
    )


def test_latest_revision_moves_provider_to_new_state(run):
    revisions = [
        make_revision(1, 9, state="TX", payment=2e6),
        make_revision(2, 0, state="OH"),
    ]
    rows = [make_provider(), make_provider(), make_provider(npi=2)]
    result_df = run(
        "revision_impact_by_state", provider_raw=rows, provider_revisions=revisions
    )
    expected = [("CA", 3, 1, 300.0, 100.0, 0, 0), ("TX", 0, 1, None, 2e6, 0, 1)]
    assert_same_rows(result_df.collect(), expected)


def test_state_cost_is_adjusted_for_specialty_mix(run):
    rows = [
        make_provider(payment=300.0),
        make_provider(state="TX"),
        make_provider(state="TX", specialty="Eye"),
    ]
    actual = run("mix_adjusted_state_cost", provider_raw=rows).collect()
    assert_same_rows(
        actual, [("CA", 1, 300.0, 200.0, 1.5), ("TX", 2, 200.0, 300.0, 2 / 3)]
    )


def test_hourly_windows_use_event_time_and_count_delays_over_one_hour_as_late(run):
    valid_payload = payload(record("a.csv"))
    events = [
        make_event(1, valid_payload, 0, 3600),
        make_event(2, valid_payload, 3599, 3601),
        make_event(3, "{", 3600),
    ]
    result_df = run("stream_hourly_verdicts", arrival_events=events)
    offset_seconds = F.unix_seconds("hour_start") - int(make_timestamp(0).timestamp())
    expected = [(0, "ok", 2, 1, 200), (3600, "malformed_event", 1, 0, None)]
    assert_same_rows(
        result_df.withColumn("hour_start", offset_seconds).collect(), expected
    )


def test_revision_above_specialty_cutoff_emits_single_alert(run):
    revisions = [make_revision(1, 0, payment=99.5)] * 2 + [
        make_revision(2, 0, payment=99.0)
    ]
    revisions += [
        make_revision(2 + i, 0, specialty="Eye", payment=i * 1e6) for i in (1, 2)
    ]
    history = [make_provider(payment=0.0), make_provider()]
    result_df = run(
        "stream_outlier_alerts", provider_raw=history, provider_revisions=revisions
    )
    assert_same_rows(
        result_df.select("revision_id", "cutoff").collect(), [(1, 99.0), (4, 1033737.0)]
    )


def test_audits_are_deduplicated_and_grouped_by_provider_outlier_flag(run):
    rows = [
        make_provider(),
        make_provider(payment=2e6),
        make_provider(npi=2),
        make_provider(npi=None, payment=2e6),
    ]
    audits = [audit(1, 1, "improper", 7.5)] * 2 + [
        audit(2, 1, "cleared"),
        audit(3, 2, "cleared"),
    ]
    audits += [audit(4, None, "cleared", math.nan), audit(5, 2, "withdrawn")]
    assert_same_rows(
        run(
            "outlier_flag_audit_yield", provider_raw=rows, provider_audits=audits
        ).collect(),
        [
            ("random", "flagged", 2, 1, 0.5, 2.0, 7.5),
            ("random", "unflagged", 1, 0, 0.0, 0.0, 0.0),
            ("random", "unmatched", 1, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_history_period_ends_on_state_change_or_year_gap(run):
    state_by_year = {2019: "CA", 2020: "CA", 2021: "TX", 2023: "TX"}
    rows = [
        make_provider(year=year, state=state) for year, state in state_by_year.items()
    ]
    rows += [
        make_provider(year=2020, state="AK", payment=99.0),
        make_provider(npi=None, year=2022),
    ]
    assert_same_rows(
        run("provider_history", provider_raw=rows).collect(),
        [
            (1, 1, "CA", "Family Care", 2019, 2020, "new", False),
            (1, 2, "TX", "Family Care", 2021, 2021, "state", False),
            (1, 3, "TX", "Family Care", 2023, 2023, "returned", True),
        ],
    )
