"""Reports that query the processed table through the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costward.operators.summaries import top_specialties, top_states
from costward.plans.provider_load import provider_etl_load
from costward.schema import (
    BENEFICIARIES,
    NAME,
    NPI,
    OUTLIER,
    PAYMENT,
    SERVICES,
    SPECIALTY,
    STATE,
)


def get_high_cost_providers(processed: DataFrame, state: str) -> DataFrame:
    """Return the outlier rows for one state. Partition pruning skips the other states."""
    return processed.filter((F.col(STATE) == state) & F.col(OUTLIER)).select(
        NPI, NAME, SPECIALTY, STATE, PAYMENT, BENEFICIARIES, SERVICES
    )


def top_specialties_by_avg_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten specialties by average payment.

    Rows with a null payment are counted but not averaged. There is no minimum group size, so check
    ``provider_count`` before drawing conclusions about a rare specialty.
    """
    return top_specialties(provider_etl_load(spark, data_dir))


def top_states_by_total_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by total payment."""
    return top_states(provider_etl_load(spark, data_dir))


def state_outlier_extract(
    spark: SparkSession, data_dir: str, state: str = "CA"
) -> DataFrame:
    """Extract one state's high-cost providers for auditors."""
    return get_high_cost_providers(provider_etl_load(spark, data_dir), state)
