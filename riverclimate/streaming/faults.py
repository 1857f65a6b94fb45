"""Current state of every outage incident from a stream of polled snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverclimate.operators.common import latest_by
from riverclimate.sources.outages import FAULT_SCHEMA

CURRENT_COLUMNS = ["incident_reference", "polled_at", "status_id", "no_customers_affected", "restored_datetime",
                   "estimated_restoration_date", "operating_zone", "creation_datetime"]


def start_current_faults(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the newest snapshot per incident as streaming state.

    A streaming aggregation holds, per incident, the snapshot with the latest
    ``polled_at`` seen so far (``max_by`` over the whole row); in update mode
    each micro-batch emits only the incidents it changed, written to
    ``batch=<id>``.  No watermark is set, so a snapshot of any age still
    competes; state is one row per incident.
    """
    snaps = spark.readStream.schema(FAULT_SCHEMA).parquet(source).where(F.col("incident_reference").isNotNull())
    row = F.struct(*[F.col(c) for c in CURRENT_COLUMNS])
    state = (snaps.groupBy("incident_reference").agg(F.max_by(row, "polled_at").alias("r"))
             .select("r.*"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_faults_view(spark: SparkSession, out_path: str) -> DataFrame:
    """The current-state table: per incident, the emitted row with the latest poll time."""
    rows = spark.read.parquet(out_path).select(*CURRENT_COLUMNS)
    return latest_by(rows, ["incident_reference"], "polled_at")
