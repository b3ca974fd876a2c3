import csv
import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costward.functions.csv_text import csv_fields, lower_case
from costward.functions.money import MoneySum, format_currency
from costward.functions.numbers import (
    exceeds,
    finite,
    log_bucket,
    parse_number,
    truncate,
)
from costward.functions.verdicts import response_body
from costward.workspace import create_local_df


def evaluate(spark, column_fn, dtype, values):
    df = create_local_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(setting, request):
    setting("spark.sql.ansi.enabled", request.param)


def test_nan_and_infinity_never_exceed_threshold(spark):
    values = [5.0, 5.01, None, math.nan, math.inf]
    flags = evaluate(spark, lambda value: exceeds(finite(value), 5), "double", values)
    assert flags == [False, True, False, False, False]


@pytest.mark.parametrize(
    "to, expected",
    [
        ("int", [12, -12, 2**31 - 1, None, None, None, None, None]),
        ("bigint", [12, -12, 2**31 - 1, 2**31, -(2**63), None, None, None]),
    ],
)
def test_truncate_rounds_toward_zero_and_returns_null_on_overflow(
    spark, either_mode, to, expected
):
    values = [12.9, -12.9, 2**31 - 0.1, 2.0**31, -(2.0**63), 2.0**63, math.nan, None]
    assert (
        evaluate(spark, lambda value: truncate(value, to), "double", values) == expected
    )


@pytest.mark.parametrize(
    "to, readable, unreadable",
    [
        (
            "bigint",
            {"007": 7, "+1": 1, str(-(2**63)): -(2**63)},
            ["1.0", "1e3", str(2**63)],
        ),
        (
            "double",
            {"1.25E+06": 1.25e6, "-.5": -0.5, "3.": 3.0},
            ["1e999", "0x1p3", "12d", "."],
        ),
    ],
)
def test_parse_number_accepts_only_plain_numbers(
    spark, either_mode, to, readable, unreadable
):
    unreadable = [*unreadable, "", " 1", "1\n", "NaN", "Infinity", "$1,200", "١٢", "-"]
    texts = [*readable, *unreadable]
    parsed = evaluate(spark, lambda text: parse_number(text, to), "string", texts)
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_log_bucket_is_monotonic(spark, values):
    buckets = evaluate(
        spark, lambda value: log_bucket(value, 32), "double", sorted(values)
    )
    assert buckets == sorted(buckets)


@given(st.lists(st.text('",a\\ é\t ', max_size=12), min_size=200))
@example(['"' + 'a""' * 20_000 + '",b'])
def test_csv_fields_matches_stdlib_csv_reader(spark, lines):
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(spark, csv_fields, "string", lines) == expected


def test_lower_case_handles_non_ascii(spark):
    assert evaluate(spark, lower_case, "string", ["Tot_SRVCS", "ÉTÉ"]) == [
        "tot_srvcs",
        "été",
    ]


@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(-(10**11), 10**11)), min_size=60)
)
@example([(0, 100), (0, 101), (1, -100), (1, -101), (2, 10), (2, 20), (2, -30)])
def test_money_sum_and_mean_match_decimal_arithmetic(spark, amounts):
    dollars = [(key, cents / 100) for key, cents in amounts]
    df = create_local_df(spark, dollars, "key int, paid double")
    money_sum = MoneySum.of("paid")
    agg_df = df.groupBy("key").agg(
        money_sum.total(), money_sum.rounded_total(), money_sum.rounded_mean()
    )
    for key, total, rounded_total, rounded_mean in agg_df.collect():
        decimals = [Decimal(cents) / 100 for group, cents in amounts if group == key]
        mean = (sum(decimals) / len(decimals)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert (total, rounded_total, rounded_mean) == (float(sum(decimals)),) * 2 + (
            float(mean),
        )


@pytest.mark.parametrize(
    "amounts, total, mean",
    [
        ([1e12, 1.0, 1.0], 1e12 + 2, 333333333334.0),
        ([0.0049996], 0.0, 0.0),
        ([-1234567.005], -1234567.01, -1234567.01),
        ([0.0025, 0.0025], 0.01, 0.0),
        ([1e20, 12345678901.23, -1e20], 12345678901.23, 4115226300.41),
    ],
)
def test_large_and_sub_cent_amounts_are_rounded_once(
    spark, either_mode, amounts, total, mean
):
    df = create_local_df(spark, [(amount,) for amount in amounts], "paid double")
    money_sum = MoneySum.of("paid")
    assert tuple(
        df.agg(money_sum.rounded_total(), money_sum.rounded_mean()).first()
    ) == (total, mean)


def test_extreme_amount_is_included_in_total(spark):
    df = create_local_df(spark, [(1e300,), (2.5,), (None,)], "paid double")
    money_sum = MoneySum.of("paid")
    assert tuple(
        df.agg(money_sum.rounded_total(), money_sum.rounded_mean()).first()
    ) == (1e300, 5e299)


def test_format_currency(spark):
    formatted = evaluate(
        spark, format_currency, "double", [1234.56, -5.0, 0.125, 0.375, 2.675, None]
    )
    assert formatted == ["$1,234.56", "$-5.00", "$0.12", "$0.38", "$2.67", None]


def test_response_body_encodes_message_as_json(spark):
    messages = ['Empty file: a "b"\\c é\t.csv', "123"]
    assert (
        list(map(json.loads, evaluate(spark, response_body, "string", messages)))
        == messages
    )
