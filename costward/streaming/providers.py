"""Tables maintained from streams of provider records and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costward.operators.cleaning import flag_above, normalize
from costward.operators.joins import Lookup
from costward.operators.quantiles import exact_quantiles
from costward.operators.revisions import latest_revisions
from costward.operators.summaries import cost_measures, outlier_count, with_position
from costward.schema import (
    HIGH_COST_QUANTILE,
    HIGH_COST_THRESHOLD,
    NPI,
    OUTLIER,
    PAYMENT,
    SPECIALTY,
    STATE,
    YEAR,
)
from costward.sources.dataset import (
    PROVIDER_RAW,
    PROVIDER_REVISIONS,
    read_table,
    stream_table,
)
from costward.sources.tables import ParquetTable
from costward.streaming.batches import start_foreach_batch
from costward.streaming.increments import IncrementalTable
from costward.workspace import scratch_folder

_REVISION_TYPES = {
    NPI: "bigint",
    YEAR: "int",
    "revision_id": "bigint",
    "revised_at": "timestamp",
    SPECIALTY: "string",
    STATE: "string",
    PAYMENT: "double",
    OUTLIER: "boolean",
}
_ALERT_TYPES = {
    "revision_id": "bigint",
    NPI: "bigint",
    YEAR: "int",
    SPECIALTY: "string",
    PAYMENT: "double",
}


def state_total_table(spark: SparkSession, path: str) -> ParquetTable:
    types = {
        STATE: "string",
        "position": "int",
        "total_provider": "bigint",
        "avg_payment": "double",
        "total_payment": "double",
        "outlier_count": "bigint",
    }
    return ParquetTable(spark, path, types)


def current_revision_table(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(spark, path, _REVISION_TYPES, latest_revisions)


def alert_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, {**_ALERT_TYPES, "cutoff": "double"})


def start_state_total_stream(
    providers_df: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ranking of all states by total payment in :func:`state_total_table`.

    Spark's state store holds one exact running sum per state, so earlier rows are not read again.
    """
    table = state_total_table(providers_df.sparkSession, output)
    totals_df = (
        flag_above(normalize(providers_df.select(STATE, PAYMENT)))
        .groupBy(STATE)
        .agg(*cost_measures("total_provider"), outlier_count())
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        table.replace(with_position(batch_df, "total_payment", STATE))

    return start_foreach_batch(
        totals_df, checkpoint_dir, process_batch, interval, output_mode="complete"
    )


def start_revision_stream(
    revisions_df: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest revision of each provider and year into :func:`current_revision_table`.

    Revisions are ordered by issue time, so late and duplicate deliveries are safe.
    """
    table = current_revision_table(revisions_df.sparkSession, output)
    return start_foreach_batch(
        flag_above(normalize(revisions_df)), checkpoint_dir, table.add, interval
    )


def start_outlier_alert_stream(
    revisions_df: DataFrame,
    history_df: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each revision whose payment exceeds its specialty's cutoff to :func:`alert_table`.

    Cutoffs are the 99th percentiles of ``history_df`` at stream startup. Specialties without
    history fall back to the fixed threshold. Redelivered revisions do not raise duplicate alerts.
    """
    table = alert_table(revisions_df.sparkSession, output)
    percentiles_df = exact_quantiles(
        history_df, PAYMENT, [HIGH_COST_QUANTILE], by=[SPECIALTY]
    )
    cutoff_lookup = Lookup(
        percentiles_df.select(SPECIALTY, "quantile_value"), [SPECIALTY]
    )
    cutoff = F.coalesce("quantile_value", F.lit(float(HIGH_COST_THRESHOLD))).alias(
        "cutoff"
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        alerts_df = (
            cutoff_lookup.attach_to(batch_df, "left")
            .select(*_ALERT_TYPES, cutoff)
            .filter(F.col(PAYMENT) > F.col("cutoff"))
            .distinct()
        )
        table.append_once(
            alerts_df.join(table.read(), "revision_id", "left_anti"), change_id
        )

    return start_foreach_batch(
        normalize(revisions_df.select(*_ALERT_TYPES)),
        checkpoint_dir,
        process_batch,
        interval,
    )


def stream_state_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all provider records and return the state cost ranking."""
    providers_df = stream_table(spark, data_dir, PROVIDER_RAW)
    scratch_dir = scratch_folder(spark, "states")
    start_state_total_stream(
        providers_df, f"{scratch_dir}/table", f"{scratch_dir}/progress"
    ).awaitTermination()
    return state_total_table(spark, f"{scratch_dir}/table").read()


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revisions and return the latest one for each provider and year."""
    revisions_df = stream_table(spark, data_dir, PROVIDER_REVISIONS)
    scratch_dir = scratch_folder(spark, "revisions")
    start_revision_stream(
        revisions_df, f"{scratch_dir}/table", f"{scratch_dir}/progress"
    ).awaitTermination()
    return current_revision_table(spark, f"{scratch_dir}/table").read()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revisions and return the outlier alerts, using the raw table as the baseline.

    A revision raises an alert if its payment exceeds its specialty's baseline 99th percentile.
    """
    revisions_df = stream_table(spark, data_dir, PROVIDER_REVISIONS)
    history_df = read_table(spark, data_dir, PROVIDER_RAW)
    scratch_dir = scratch_folder(spark, "alerts")
    query = start_outlier_alert_stream(
        revisions_df, history_df, f"{scratch_dir}/table", f"{scratch_dir}/progress"
    )
    query.awaitTermination()
    return alert_table(spark, f"{scratch_dir}/table").read()
