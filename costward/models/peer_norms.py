"""Per-specialty baselines: the mean and standard deviation of each element of a feature vector."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costward.operators.joins import Lookup
from costward.schema import SPECIALTY
from costward.workspace import materialize


@dataclass(frozen=True)
class PeerNorms:
    """Arrays of ``means`` and ``spreads`` (standard deviations), per specialty and nationally."""

    by_specialty: Lookup
    national_means: Column
    national_spreads: Column

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector: Column,
        num_features: int,
        prior_rows: float,
        predicate: Callable[[Column, Column], Column] = lambda value, index: F.lit(
            True
        ),
    ) -> "PeerNorms":
        """Compute statistics over the ``vector`` elements that satisfy ``predicate(value, index)``.

        Each specialty is smoothed with ``prior_rows`` pseudo-observations from the national
        distribution, so rare specialties get usable estimates. An element that is always null has
        null statistics.
        """
        value = F.col("value")
        sums = materialize(
            df.select("*", F.posexplode(vector).alias("index", "value"))
            .withColumn("value", F.when(predicate(value, F.col("index")), value))
            .groupBy(SPECIALTY, "index")
            .agg(F.count(value), F.sum(value), F.sum(value * value))
            .toDF(SPECIALTY, "index", "count", "total", "squares")
            .fillna(0.0)
        )
        count = F.col("count")
        total = F.col("total")
        sum_sq = F.col("squares")

        overall_mean = F.try_divide(F.sum(total), F.sum(count))
        overall_stddev = F.sqrt(
            F.abs(F.try_divide(F.sum(sum_sq), F.sum(count)) - overall_mean**2)
        )
        national_stats = sorted(
            sums.groupBy("index").agg(overall_mean, overall_stddev).collect()
        )
        national_means, national_spreads = (
            F.lit([row[field] for row in national_stats] or [None] * num_features).cast(
                "array<double>"
            )
            for field in (1, 2)
        )

        specialty_scatter = F.abs(sum_sq - total * total / F.greatest(count, F.lit(1)))
        prior_scatter = prior_rows * F.get(national_spreads, "index") ** 2
        mean = (total + prior_rows * F.get(national_means, "index")) / (
            count + prior_rows
        )
        stddev = F.sqrt((specialty_scatter + prior_scatter) / (count + prior_rows))
        norms = F.sort_array(F.collect_list(F.struct("index", "mean", "spread")))
        specialty_stats = (
            sums.withColumns({"mean": mean, "spread": stddev})
            .groupBy(SPECIALTY)
            .agg(norms["mean"].alias("means"), norms["spread"].alias("spreads"))
        )
        return cls(
            Lookup(specialty_stats, [SPECIALTY]), national_means, national_spreads
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Join ``means`` and ``spreads`` by specialty, using national values for unseen ones."""
        return self.by_specialty.attach_to(df, "left").withColumns(
            {
                "means": F.coalesce("means", self.national_means),
                "spreads": F.coalesce("spreads", self.national_spreads),
            }
        )
