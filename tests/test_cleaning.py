import math

import pytest
from pyspark.sql import functions as F

from costward.operators.cleaning import (
    MissingColumnsError,
    clean_for_analysis,
    clean_for_load,
    fill_with_zero,
)
from costward.operators.profiling import count_missing, describe, shape
from costward.operators.summaries import top_specialties
from costward.schema import (
    CONDITIONS,
    NPI,
    OUTLIER,
    PAYMENT,
    SERVICES,
    SPECIALTY,
    STATE,
)
from tests import awkward
from tests.builders import column, make_df, make_provider
from tests.comparison import assert_same_rows

EDGE_CASES = [
    make_provider(npi=1, payment=100.0, services=12.9, diabetes=None),
    make_provider(npi=2, payment=1033737.0, services=-12.9),
    make_provider(npi=3, payment=1033737.01, services=0.5, diabetes=0.0, state="TX"),
    make_provider(npi=4, payment=math.nan, services=None, diabetes=None, state=None),
    make_provider(npi=5, payment=2e6, services=3e9, diabetes=75.0, state="NY"),
]


def collect_cleaned_values(df):
    selected_df = df.orderBy(NPI).select(
        SERVICES, CONDITIONS["diabetes"], STATE, OUTLIER
    )
    return [tuple(row) for row in selected_df.collect()]


def test_clean_for_load_fills_only_percentages_and_uses_fixed_threshold(spark):
    assert collect_cleaned_values(clean_for_load(make_df(spark, EDGE_CASES))) == [
        (12, 0, "CA", False),
        (-12, 25, "CA", False),
        (0, 0, "TX", True),
        (None, 0, None, False),
        (None, 75, "NY", True),
    ]


def test_clean_for_analysis_fills_all_nulls_and_uses_percentile_threshold(spark):
    assert collect_cleaned_values(clean_for_analysis(make_df(spark, EDGE_CASES))) == [
        (12, 0, "CA", False),
        (-12, 25, "CA", False),
        (0, 0, "TX", False),
        (0, 0, "0", False),
        (3_000_000_000, 75, "NY", True),
    ]


def test_clean_for_load_normalizes_column_case_and_types(spark):
    typed_df = make_df(spark, EDGE_CASES)
    string_df = typed_df.select(
        *(F.col(name).cast("string").alias(name.upper()) for name in typed_df.columns)
    )
    assert clean_for_load(string_df).dtypes == clean_for_load(typed_df).dtypes
    assert_same_rows(
        clean_for_load(string_df).collect(), clean_for_load(typed_df).collect()
    )


def test_error_lists_missing_core_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        clean_for_load(make_df(spark, EDGE_CASES).drop(STATE, PAYMENT))
    assert exc_info.value.columns == [STATE, PAYMENT]


def test_clean_for_load_is_idempotent(spark):
    cleaned_df = clean_for_load(make_df(spark, awkward.providers()))
    assert cleaned_df.count() == len(awkward.providers())
    assert_same_rows(clean_for_load(cleaned_df).collect(), cleaned_df.collect())


def test_fill_with_zero_leaves_no_nulls(spark):
    filled_df = fill_with_zero(make_df(spark, awkward.providers()))
    assert set(column(count_missing(filled_df), "n_null")) == {0}


def test_describe_interpolates_quartiles(spark):
    df = make_df(
        spark,
        [make_provider(payment=value) for value in (1.0, 2.0, 3.0, 100.0, math.nan)],
    )
    _, *statistics = describe(df, [PAYMENT]).first()
    assert statistics == pytest.approx(
        [4, 26.5, 49.0068, 1, 1.75, 2.5, 27.25, 100], abs=1e-4
    )
    assert tuple(shape(df).first()) == (5, len(df.columns))


def test_top_specialties_breaks_ties_by_name(spark):
    means = {None: 5.0, "b": 5.0, "B": 5.001, "a": 9.0, "unpaid": None}
    df = make_df(
        spark,
        [make_provider(specialty=name, payment=mean) for name, mean in means.items()],
    )
    assert [row[SPECIALTY] for row in top_specialties(df, 3).collect()] == [
        "a",
        "B",
        "b",
    ]
