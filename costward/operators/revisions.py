"""Deduplicate revisions of provider records, keeping the latest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costward.schema import NPI, YEAR

REVISION_KEY = (NPI, YEAR)
REVISION_ORDER = ("revised_at", "revision_id")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision row per provider and year, breaking ties by highest revision id.

    Revisions with a null provider id are dropped. Partial aggregation reduces a provider with many
    revisions to one row per key in each task before the shuffle.
    """
    value_columns = [name for name in revisions.columns if name not in REVISION_KEY]
    return (
        revisions.filter(F.col(NPI).isNotNull())
        .groupBy(*REVISION_KEY)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*REVISION_ORDER)).alias(
                "latest"
            )
        )
        .select(*REVISION_KEY, "latest.*")
    )
