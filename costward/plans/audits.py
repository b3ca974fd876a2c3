"""Evaluation of the high-cost flag against audit outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costward.functions.money import MoneySum
from costward.functions.numbers import finite
from costward.operators.joins import Lookup
from costward.schema import NPI, OUTLIER, YEAR
from costward.sources.dataset import PROVIDER_AUDITS, read_providers, read_table


def audit_yield(providers: DataFrame, audits: DataFrame) -> DataFrame:
    """Aggregate resolved audits, findings and recovered amounts by audit source and flag group.

    An audit is ``flagged`` if any row for its provider and year is flagged, ``unflagged`` if none
    is, and ``unmatched`` if no row matches. ``lift`` is a group's hit rate divided by its source's
    overall hit rate. Provider rows are filtered to audited providers before aggregation.
    """
    join_keys = [NPI, YEAR]
    resolved = audits.filter(F.col("outcome").isin("improper", "cleared"))
    distinct_audits = resolved.select(
        "audit_id", *join_keys, "audit_source", "outcome", "recovered_amt"
    ).distinct()
    audited_keys = Lookup(resolved.select(*join_keys).dropna().distinct(), join_keys)
    audited = audited_keys.attach_to(providers, "left_semi")
    flags = Lookup(
        audited.groupBy(*join_keys).agg(F.max(OUTLIER).alias(OUTLIER)), join_keys
    )
    flag = F.col(OUTLIER)
    flag_group = F.when(flag, "flagged").when(~flag, "unflagged").otherwise("unmatched")
    recovered = F.coalesce(
        MoneySum.of(finite("recovered_amt")).rounded_total(), F.lit(0.0)
    )
    window = Window.partitionBy("audit_source")
    hit_rate = F.col("improper_count") / F.col("audit_count")
    source_rate = F.sum("improper_count").over(window) / F.sum("audit_count").over(
        window
    )
    return (
        flags.attach_to(distinct_audits, "left")
        .groupBy("audit_source", flag_group.alias("flag_group"))
        .agg(
            F.count("*").alias("audit_count"),
            F.count_if(F.col("outcome") == "improper").alias("improper_count"),
            recovered.alias("total_recovered"),
        )
        .select(
            "audit_source",
            "flag_group",
            "audit_count",
            "improper_count",
            hit_rate.alias("hit_rate"),
            F.try_divide(hit_rate, source_rate).alias("lift"),
            "total_recovered",
        )
    )


def outlier_flag_audit_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often audits of flagged and unflagged providers find improper billing."""
    audits = read_table(spark, data_dir, PROVIDER_AUDITS)
    return audit_yield(read_providers(spark, data_dir), audits)
