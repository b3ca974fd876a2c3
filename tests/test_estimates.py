"""Test approximate aggregates against exact results, and cost factors against marginal totals."""

from collections import defaultdict

import numpy as np
import pytest

from costward.operators import factors
from costward.plans import estimates
from costward.plans.costs import state_specialty_cost_factors
from costward.schema import NPI, OUTLIER, PAYMENT, SPECIALTY, STATE, YEAR
from costward.sources.dataset import read_providers
from tests.builders import make_df, make_provider
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", params=["medium_dataset", "awkward_dataset"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return (
        read_providers(spark, data_dir).select(NPI, STATE, SPECIALTY, PAYMENT).collect()
    )


def assert_rank_within(payments, estimate, quantile, relative_error):
    payments = np.array(payments)
    assert (payments < estimate).sum() <= (quantile + relative_error) * len(
        payments
    ) + 1
    assert (payments <= estimate).sum() >= (quantile - relative_error) * len(
        payments
    ) - 1


def test_approx_quantiles_are_within_rank_error(spark, data_dir, rows):
    payments_by_group = defaultdict(list)
    for row in rows:
        for group in (("all", None), ("state", row[STATE])):
            payments_by_group[group].append(row[PAYMENT] or 0.0)
    result = estimates.approx_payment_quantiles(spark, data_dir).collect()
    assert len(result) == len(payments_by_group) * 4
    for scope, state, percentile, row_count, payment in result:
        assert row_count == len(payments_by_group[scope, state])
        assert_rank_within(
            payments_by_group[scope, state], payment, percentile / 100, 0.001
        )


def test_approx_outlier_flags_use_single_cutoff(spark, data_dir, rows):
    flagged_pdf = estimates.approx_outlier_flags(spark, data_dir).toPandas()
    (cutoff,) = set(flagged_pdf["cutoff"])
    assert sorted(flagged_pdf[PAYMENT]) == sorted(row[PAYMENT] or 0.0 for row in rows)
    assert (flagged_pdf[OUTLIER] == (flagged_pdf[PAYMENT] > cutoff)).all()
    assert_rank_within(flagged_pdf[PAYMENT], cutoff, 0.99, 0.0005)


def test_approx_distinct_provider_counts_are_within_five_percent(spark, data_dir, rows):
    npis_by_group = defaultdict(list)
    for row in rows:
        for group in (
            ("all", None),
            ("state", row[STATE]),
            ("specialty", row[SPECIALTY]),
        ):
            npis_by_group[group].append(row[NPI])
    result = estimates.approx_distinct_providers(spark, data_dir).collect()
    assert len(result) == len(npis_by_group)
    for scope, value, row_count, distinct_count in result:
        assert row_count == len(npis_by_group[scope, value])
        assert distinct_count == pytest.approx(
            len(set(npis_by_group[scope, value]) - {None}), rel=0.05, abs=2
        )


def test_cost_factors_reproduce_marginal_totals(spark, data_dir, rows):
    result = state_specialty_cost_factors(spark, data_dir).collect()
    factor_by_group = {(row.scope, row.group_value): row.factor for row in result}
    observed_totals = defaultdict(float)
    fitted_totals = defaultdict(float)
    for row in rows:
        if (row[PAYMENT] or 0) > 0:
            state = ("state", row[STATE])
            specialty = ("specialty", row[SPECIALTY])
            for group in (state, specialty):
                observed_totals[group] += row[PAYMENT]
                fitted_totals[group] += (
                    factor_by_group[state] * factor_by_group[specialty]
                )
    assert factor_by_group.keys() == observed_totals.keys()
    assert fitted_totals == pytest.approx(observed_totals, rel=1e-9)


def make_payments_df(spark, payments):
    rows = [
        make_provider(state=state, specialty=specialty, payment=amount)
        for state, specialty, amount in payments
    ]
    return make_df(spark, rows)


def test_cost_factors_are_normalized_per_connected_component(spark):
    payments = [
        ("A", "x", 10.0),
        ("A", None, 20.0),
        (None, "x", 30.0),
        (None, None, 60.0),
    ]
    payments += [("B", "y", 8.0), ("B", "y", 8.0), ("C", "y", 2.0)]
    assert_same_rows(
        factors.cost_factors(make_payments_df(spark, payments)).collect(),
        [
            ("state", "A", 2, 0.5),
            ("state", None, 2, 1.5),
            ("specialty", "x", 2, 20.0),
            ("specialty", None, 2, 40.0),
            ("state", "B", 2, 4 / 3),
            ("state", "C", 1, 1 / 3),
            ("specialty", "y", 3, 6.0),
        ],
    )


@pytest.mark.parametrize("scale, more_levels", [(1e6, 0), (1e9, 0), (1e9, 1_100)])
def test_cost_factors_converge_for_states_linked_by_one_tiny_payment(
    spark, scale, more_levels
):
    payments = [
        ("A", "x", 5 * scale),
        ("A", "link", 0.01),
        ("B", "link", 0.03),
        ("B", "y", 9 * scale),
    ]
    expected = {"A": 0.5, "B": 1.5, "x": 10 * scale, "y": 6 * scale, "link": 0.02}
    for i in range(more_levels):
        payments.append((f"state {i}", f"kind {i}", 7.0))
        expected |= {f"state {i}": 1.0, f"kind {i}": 7.0}
    result = factors.cost_factors(make_payments_df(spark, payments)).collect()
    assert {row.group_value: row.factor for row in result} == pytest.approx(
        expected, rel=1e-9
    )


def test_sketches_meet_error_bounds_on_millions_of_rows(spark, tmp_path):
    num_rows = 2_000_000
    # Multiplying by a prime permutes the payments 0 to num_rows - 1, so each one equals its rank.
    spark.range(num_rows, numPartitions=6).selectExpr(
        f"id div 2 AS {NPI}",
        f"2023 AS {YEAR}",
        f"'CA' AS {STATE}",
        f"'Eye' AS {SPECIALTY}",
        f"double(id * 7919 % {num_rows}) AS {PAYMENT}",
    ).write.parquet(f"{tmp_path}/provider_raw.parquet")
    for row in estimates.approx_payment_quantiles(spark, str(tmp_path)).collect():
        assert row.payment / num_rows == pytest.approx(
            row.quantile_pct / 100, abs=0.001
        )
    cutoff = estimates.approx_outlier_flags(spark, str(tmp_path)).first().cutoff
    assert cutoff / num_rows == pytest.approx(0.99, abs=0.0005)
    for row in estimates.approx_distinct_providers(spark, str(tmp_path)).collect():
        assert row.distinct_providers == pytest.approx(num_rows / 2, rel=0.03)
