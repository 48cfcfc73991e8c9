"""Daily counts and mean distance per cluster from a stream of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval, try_divide, when
from pyspark.sql.streaming import DataStreamWriter

from flockwise.operators.assign import assign
from flockwise.operators.centers import Centers
from flockwise.sources.keyed_table import KeyedTable
from flockwise.streaming.base import StreamJob

_DAILY_SCHEMA = (
    "flight_date date, cluster_id bigint, n bigint, sum_dist double, n_late bigint"
)


class DailyClusters(StreamJob):
    """Aggregate a stream of points by scheduled date and cluster.

    Points loaded more than ``late_after_hours`` after their scheduled time are counted separately. Lateness comes
    from each point's timestamps rather than a watermark, so late data is never dropped and results do not depend
    on micro-batch boundaries. Each batch increments the counts of the affected dates; the output table is the only
    state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        centers: Centers,
        late_after_hours: int = 72,
    ) -> None:
        super().__init__(spark, folder)
        self._centers = centers
        self._late_after_hours = late_after_hours
        self._days = KeyedTable(
            spark,
            f"{folder}/days",
            _DAILY_SCHEMA,
            ["flight_date", "cluster_id"],
            additive=True,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        late_cutoff = col("scheduled_at") + make_dt_interval(
            hours=lit(self._late_after_hours)
        )
        is_late = col("loaded_at") > late_cutoff
        increments = assign(
            stream.filter(col("scheduled_at").isNotNull()), self._centers
        ).select(
            col("scheduled_at").cast("date").alias("flight_date"),
            "cluster_id",
            (~is_late).cast("bigint").alias("n"),
            when(is_late, 0.0).otherwise(col("dist")).alias("sum_dist"),
            is_late.cast("bigint").alias("n_late"),
        )
        return increments.writeStream.foreachBatch(self._days.upsert)

    def read(self) -> DataFrame:
        """Return ``(flight_date, cluster_id, n, mean_dist, n_late)``; ``n`` and ``mean_dist`` exclude late points."""
        mean_dist = try_divide("sum_dist", "n").alias("mean_dist")
        return self._days.read().select(
            "flight_date", "cluster_id", "n", mean_dist, "n_late"
        )
