"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from costward.operators.cleaning import clean_for_load
from costward.operators.summaries import top_specialties
from costward.operators.uploads import (
    get_accepted_files,
    find_malformed_lines,
    get_header_lines,
    parse_provider_records,
)
from costward.operators.validation import (
    explode_records,
    extract_first_records,
    is_accepted,
)
from costward.plans.costs import top_specialties_per_state
from costward.plans.distribution import payment_percentile_ranks
from costward.plans.landing_checks import raw_file_overview
from costward.plans.outliers import specialty_peer_outliers
from costward.plans.processed_reports import state_outlier_extract
from costward.plans.provider_history import provider_payment_changes
from costward.plans.quality import duplicate_provider_audit
from costward.schema import OUTLIER, PAYMENT, SPECIALTY, STATE, YEAR
from costward.sources.dataset import read_providers, read_table
from costward.sources.landing import open_landing

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def test_cleaning_does_not_shuffle(spark, small_dataset, plan):
    assert (
        count_shuffles(
            plan(clean_for_load(read_table(spark, small_dataset, "provider_raw")))
        )
        == 0
    )


def test_top_specialties_prunes_columns_and_avoids_full_sort(
    spark, small_dataset, plan
):
    plan_text = plan(top_specialties(read_providers(spark, small_dataset)))
    assert f"ReadSchema: struct<{SPECIALTY}:string,{PAYMENT}:double>" in plan_text
    assert "TakeOrderedAndProject" in plan_text and "Sort" not in plan_text
    assert count_shuffles(plan_text) == 1


def test_state_extract_uses_partition_pruning_and_predicate_pushdown(
    spark, small_dataset, plan
):
    plan_text = plan(state_outlier_extract(spark, small_dataset, "TX"), "formatted")
    assert re.search(rf"PartitionFilters: .*{STATE}#\d+ = TX", plan_text)
    assert re.search(rf"PushedFilters: .*EqualTo\({OUTLIER},true\)", plan_text)


def test_payment_changes_push_down_year_filter(spark, small_dataset, plan):
    plan_text = plan(provider_payment_changes(spark, small_dataset), "formatted")
    assert re.search(rf"PushedFilters: .*In\({YEAR}", plan_text)


@pytest.mark.parametrize("query", [top_specialties_per_state, raw_file_overview])
def test_top_n_per_group_applies_limit_before_shuffle(
    spark, small_dataset, plan, query
):
    assert re.search(r"WindowGroupLimit .* Partial", plan(query(spark, small_dataset)))


def test_two_rankings_share_one_shuffle(spark, small_dataset, plan):
    assert count_shuffles(plan(payment_percentile_ranks(spark, small_dataset))) == 1


def test_non_broadcast_totals_join_does_not_reshuffle_rows(
    spark, small_dataset, plan, as_if_huge
):
    plan_text = plan(payment_percentile_ranks(spark, small_dataset))
    rows_plan, _, totals_plan = plan_text.partition("FileScan")
    assert (count_shuffles(rows_plan), count_shuffles(totals_plan)) == (1, 1)


def test_duplicate_audit_applies_semi_join_before_shuffle(spark, small_dataset, plan):
    plan_text = plan(duplicate_provider_audit(spark, small_dataset))
    _, pre_shuffle_plan = plan_text.rsplit(" Exchange ", 1)
    assert re.search(r"BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)


def test_header_extraction_does_not_sort(spark, small_dataset, plan):
    assert "Sort" not in plan(
        get_header_lines(open_landing(spark, small_dataset).lines)
    )


def test_outlier_cutoffs_are_applied_without_shuffle(spark, small_dataset, plan):
    assert count_shuffles(plan(specialty_peer_outliers(spark, small_dataset))) == 0


def test_upload_parsing_pushes_down_file_id_filter(spark, small_dataset, plan):
    landing = open_landing(spark, small_dataset)
    files = get_accepted_files(landing.uploads, landing.lines)
    plan_text = plan(parse_provider_records(files, landing.lines), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(file_id", plan_text)


def test_filter_does_not_duplicate_json_parsing(spark, small_dataset, plan):
    events_df = read_table(spark, small_dataset, "arrival_events")
    for records_df in (explode_records(events_df), extract_first_records(events_df)):
        plan_nodes = plan(records_df.filter(is_accepted())).splitlines()
        (parse_node,) = [node for node in plan_nodes if "from_json(" in node]
        assert "Generate" in parse_node
        assert parse_node.count("from_json(") == plan(records_df).count("from_json(")


def test_lines_are_split_once_without_shuffle_and_within_jit_limit(
    spark, small_dataset, plan, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    landing = open_landing(spark, small_dataset)
    files = get_accepted_files(landing.uploads, landing.lines)
    cleaned_df = clean_for_load(
        parse_provider_records(files, landing.lines), keep=["file_id"]
    )
    for df in (cleaned_df, find_malformed_lines(files, landing.lines)):
        assert count_shuffles(plan(df)) == 0
        assert plan(df).count("regexp_extract_all(") == 1
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
