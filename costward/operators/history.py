"""Provider payment history by year.

A provider may appear several times in a year. The maximum payment is used for that year, so
duplicate rows do not affect the result. Rows with a null id or payment are excluded.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.schema import NPI, PAYMENT, YEAR


def latest_year(providers: DataFrame) -> int:
    """Return the latest year in the table, or 0 if it is empty."""
    return providers.agg(F.max(YEAR)).first()[0] or 0


def yearly_payments(providers: DataFrame) -> DataFrame:
    """Return the maximum payment for each provider and year that has one."""
    return (
        _filter_paid_providers(providers)
        .groupBy(NPI, YEAR)
        .agg(F.max(PAYMENT).alias(PAYMENT))
    )


def payments_in_years(providers: DataFrame, years: Mapping[str, int]) -> DataFrame:
    """Pivot payments to one named column per year, for each provider paid in any of ``years``."""
    payment_columns = [
        F.max(F.when(F.col(YEAR) == year, F.col(PAYMENT))).alias(name)
        for name, year in years.items()
    ]
    return (
        _filter_paid_providers(providers)
        .filter(F.col(YEAR).isin(*years.values()))
        .groupBy(NPI)
        .agg(*payment_columns)
    )


def _filter_paid_providers(providers: DataFrame) -> DataFrame:
    return providers.filter(F.col(NPI).isNotNull() & F.col(PAYMENT).isNotNull())
