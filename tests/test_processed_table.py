"""Tests for loading, correcting, validating and publishing the processed table."""

import pytest
from pyspark.sql import functions as F

from costward.operators.cleaning import MissingColumnsError, clean_for_load
from costward.plans import warehouse
from costward.plans.corrections import (
    compact_state_partitions,
    load_revisable,
    merge_revisions,
    deduplicate_table,
    revisable_table,
)
from costward.plans.costs import run_cost_cube
from costward.plans.provider_load import run_provider_load
from costward.plans.provider_periods import merge_release, history_table
from costward.plans.quality import run_quality_check
from costward.schema import NAME, NPI, PAYMENT, STATE, YEAR
from costward.sources.catalog import register_source, create_scratch_database
from costward.sources.publishing import Publisher
from costward.sources.tables import processed_table, open_processed_table
from tests import awkward
from tests.builders import column, make_df, make_provider, make_revision
from tests.comparison import assert_same_rows


def create_catalog_source(spark, df):
    database, location = create_scratch_database(spark, "test")
    df.write.partitionBy(YEAR).parquet(f"{location}/raw")
    register_source(spark, database, "raw", f"{location}/raw")
    return database, "raw"


@pytest.fixture
def stop_during_swap(monkeypatch):
    """Provide a runner that interrupts a job between moving old files out and moving new files in."""

    def interrupt(*_):
        raise InterruptedError

    def run_and_interrupt(job):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Publisher, "_move_contents", interrupt)
            job()

    return run_and_interrupt


def test_second_load_appends_without_rewriting_existing_files(spark, tmp_path):
    source = create_catalog_source(
        spark, make_df(spark, [make_provider(state="06"), make_provider(state="")])
    )
    run_provider_load(spark, "nightly", *source, str(tmp_path))
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob(f"{STATE}=*/*.parquet")
    }
    table = run_provider_load(spark, "nightly", *source, str(tmp_path))
    assert column(table.read(), STATE) == [None, None, "06", "06"]
    assert len(mtimes) == 2 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )


def test_load_with_missing_core_column_writes_nothing(spark, tmp_path):
    source = create_catalog_source(
        spark, make_df(spark, [make_provider()]).drop(PAYMENT)
    )
    with pytest.raises(MissingColumnsError):
        run_provider_load(spark, "nightly", *source, f"{tmp_path}/processed")
    assert not (tmp_path / "processed").exists()


def test_interrupted_deduplication_can_be_retried_without_data_loss(
    spark, tmp_path, stop_during_swap
):
    cleaned_df = clean_for_load(make_df(spark, awkward.providers()))
    table = processed_table(spark, str(tmp_path))
    table.append(cleaned_df)
    table.append(cleaned_df)
    stop_during_swap(lambda: deduplicate_table(table))
    deduplicate_table(open_processed_table(spark, str(tmp_path)))
    assert_same_rows(table.read().collect(), set(map(tuple, cleaned_df.collect())))


def test_deduplication_preserves_extra_columns(spark, tmp_path):
    table = revisable_table(spark, str(tmp_path))
    load_revisable(
        table,
        make_df(spark, [make_provider(state="06", year=y) for y in (2022, 2023, 2023)]),
    )
    deduplicate_table(open_processed_table(spark, str(tmp_path)))
    assert_same_rows(
        table.read().select(STATE, YEAR).collect(), [("06", 2022), ("06", 2023)]
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, tmp_path
):
    table = processed_table(spark, str(tmp_path))
    for states in (["CA", None, "TX"], ["CA", None], ["CA", None]):
        table.append(
            clean_for_load(
                make_df(spark, [make_provider(state=state) for state in states])
            )
        )
    rows_before = table.read().collect()
    assert set(compact_state_partitions(table)) == {"CA", None}
    assert len(list(tmp_path.glob(f"{STATE}=*/*.parquet"))) == 3
    assert_same_rows(table.read().collect(), rows_before)
    assert compact_state_partitions(table) == []


def test_merge_moves_rows_across_partitions_and_ignores_duplicate_or_stale_revisions(
    spark, tmp_path, stop_during_swap
):
    table = revisable_table(spark, str(tmp_path))
    rows = [make_provider(npi=1)] * 2 + [
        make_provider(npi=2, state="OH"),
        make_provider(npi=3, state="TX"),
    ]
    load_revisable(table, make_df(spark, rows))
    unaffected_files = set(tmp_path.glob(f"{STATE}=OH/*"))
    revisions_df = make_df(
        spark, [make_revision(8, 0, npi=1, state="TX")], "provider_revisions"
    )
    stop_during_swap(lambda: merge_revisions(table, revisions_df))
    merge_revisions(table, revisions_df)
    merge_revisions(
        table,
        make_df(spark, [make_revision(9, -1, npi=1, state="OH")], "provider_revisions"),
    )
    actual_df = table.read().select(NPI, STATE, "revision_id")
    assert_same_rows(
        actual_df.collect(), [(1, "TX", 8), (2, "OH", None), (3, "TX", None)]
    )
    assert not (tmp_path / f"{STATE}=CA").exists()
    assert set(tmp_path.glob(f"{STATE}=OH/*")) == unaffected_files


def test_large_merge_does_not_shuffle_unchanged_rows(
    spark, tmp_path, as_if_huge, stages_of
):
    def replicate_per_id(df, ids_df):
        return ids_df.crossJoin(df).withColumn(NPI, F.col("id"))

    table = revisable_table(spark, str(tmp_path))
    load_revisable(
        table, replicate_per_id(make_df(spark, [make_provider()]), spark.range(50_000))
    )
    state_change_df = make_df(
        spark, [make_revision(1, 0, state="TX")], "provider_revisions"
    )
    revisions_df = replicate_per_id(
        state_change_df, spark.range(0, 50_000, 100)
    ).withColumn("revision_id", F.col("id"))
    stages = stages_of(lambda: merge_revisions(table, revisions_df))
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 10_000
    actual = sorted(
        map(tuple, table.read().select(NPI, STATE, "revision_id").collect())
    )
    assert actual == [
        (n, "CA", None) if n % 100 else (n, "TX", n) for n in range(50_000)
    ]


def test_invalid_rows_are_quarantined_with_failed_rules(spark, tmp_path):
    rows = [
        make_provider(),
        make_provider(npi=2, allowed=None),
        make_provider(npi=None, state="ca", payment=200.0),
    ]
    run_quality_check(make_df(spark, rows), str(tmp_path))
    (quarantined_row,) = spark.read.parquet(str(tmp_path)).collect()
    assert quarantined_row.failed_rules == [
        "missing_id",
        "bad_state",
        "payment_above_allowed",
    ]
    assert (quarantined_row[STATE], quarantined_row[PAYMENT]) == ("ca", 200.0)


def test_cost_cube_overwrites_previous_output(spark, tmp_path):
    for year in (2022, 2023):
        run_cost_cube(
            clean_for_load(make_df(spark, [make_provider(year=year)]), [YEAR]),
            str(tmp_path),
        )
    assert column(spark.read.parquet(str(tmp_path)), YEAR) == [None] * 4 + [2023] * 4


def test_warehouse_keeps_previous_load_when_audit_fails(spark, monkeypatch):
    database, location = create_scratch_database(spark, "test")
    rows = [
        make_provider(name="Old", year=2021),
        make_provider(name="New", year=2022, state=None),
        make_provider(name=None, year=2023, specialty="Eye"),
    ]
    processed_df = clean_for_load(make_df(spark, rows), keep=[YEAR])
    warehouse.publish_warehouse(processed_df, database, location)

    monkeypatch.setattr(
        warehouse, "_surrogate_key", lambda column: F.lit(0).cast("bigint")
    )
    with pytest.raises(warehouse.AuditError):
        warehouse.publish_warehouse(
            processed_df.union(processed_df), database, location
        )

    star_join_df = spark.sql(f"""
        SELECT {NAME}, first_year, last_year FROM {database}.fact_provider_year
        JOIN {database}.dim_provider USING ({NPI})
        JOIN {database}.dim_state USING (state_key)
        JOIN {database}.dim_specialty USING (specialty_key)
        """)
    assert_same_rows(star_join_df.collect(), [("New", 2021, 2023)] * 3)


def test_compaction_keeps_large_partition_in_multiple_files(
    spark, tmp_path, stop_during_swap
):
    table = processed_table(spark, str(tmp_path))
    for npi in range(5):
        table.append(clean_for_load(make_df(spark, [make_provider(npi=npi)] * 50)))
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*=*/*.parquet"))
    stop_during_swap(lambda: compact_state_partitions(table, total_bytes // 2 + 1))
    compact_state_partitions(table, total_bytes // 5)
    assert len(list(tmp_path.glob("*=*/*.parquet"))) == 2
    assert column(table.read(), NPI) == sorted([*range(5)] * 50)


def test_merge_release_is_idempotent_and_rejects_out_of_order_years(spark, tmp_path):
    history = history_table(spark, str(tmp_path))
    for year in (2021, 2023, 2023):
        merge_release(history, make_df(spark, [make_provider()]), year)
    assert column(history.read(), "change_reason") == ["new", "returned"]
    with pytest.raises(ValueError, match="past 2022"):
        merge_release(history, make_df(spark, [make_provider()]), 2022)
