"""Streaming risk alerts: one alert per arriving risk cell at elevated or
critical level.

Alerts go to a Parquet file sink.  The sink records each committed micro-batch
in its metadata log under the output folder and the checkpoint records the
source files consumed, so after a restart no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from greenledger import model
from greenledger.functions import expressions as X
from greenledger.streaming.emissions import read_stream, start_writer

ALERT_COLUMNS = ["risk_id", "ticker", "reporting_year", "stage", "risk_type", "inherent_score", "risk_level"]


def alerts(risks: DataFrame, elevated: int = model.ELEVATED_THRESHOLD) -> DataFrame:
    """Risk rows scoring at least ``elevated``, with their level; works on batch and stream."""
    scored = risks.withColumn("inherent_score", X.inherent_score())
    return scored.where(F.col("inherent_score") >= elevated).select(
        *ALERT_COLUMNS[:-1], X.risk_level("inherent_score").alias("risk_level")
    )


HOTSPOT_ALERTS_SQL = """
SELECT risk_id, ticker, reporting_year, stage, risk_type, likelihood * impact AS inherent_score,
       CASE WHEN likelihood * impact >= 18 THEN 'critical' ELSE 'elevated' END AS risk_level
FROM risk_matrix WHERE likelihood * impact >= 15
"""


def start_hotspot_alerts(
    spark: SparkSession, folder: str, schema: T.StructType, sink: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Append an alert for each arriving elevated or critical risk cell to ``sink``."""
    writer = (
        alerts(read_stream(spark, folder, schema, files_per_batch))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
    )
    return start_writer(writer, checkpoint, trigger)


def stream_hotspot_alerts(
    spark: SparkSession, folder: str, schema: T.StructType, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every available risk file, then return the alerts committed so far."""
    start_hotspot_alerts(spark, folder, schema, sink, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(sink)
