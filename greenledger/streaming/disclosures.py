"""Streams over the dates of emission disclosures: counts per month, and changes of current amounts.

Each micro-batch writes its results under its own number, from its own rows and what earlier batches
left.  A batch that is repeated after a stop writes the same again, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from greenledger.operators.disclosures import dated_amounts
from greenledger.operators.emissions import LINE_KEY
from greenledger.sources import storage
from greenledger.streaming.emissions import read_stream, start_writer

CLOSED_AFTER_DAYS = 90
TOLERANCE = 1e-9


def _earlier(spark: SparkSession, root: str, number: int) -> DataFrame | None:
    """What the batches before ``number`` wrote."""
    return spark.read.parquet(root).where(F.col("batch") < number) if number and storage.exists(spark, root) else None


def _write(rows: DataFrame, root: str, number: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/batch={number}")


def start_monthly_disclosures(
    spark: SparkSession, folder: str, schema: T.StructType, result_root: str, checkpoint: str,
    files_per_batch: int | None = None, closed_after_days: int = CLOSED_AFTER_DAYS, trigger: dict | None = None,
) -> StreamingQuery:
    """Count disclosures per calendar month as they arrive.

    A month closes when it ended ``closed_after_days`` before the latest disclosure of earlier batches.  Later rows of a closed month
    go to ``late`` under ``result_root`` and are not counted.  The only thing kept from batch to batch is that latest time, so closed months
    hold no state.  Undated rows are left out.
    """
    dated = read_stream(spark, folder, schema, files_per_batch).where("disclosed_at is not null")

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        before = _earlier(session, f"{result_root}/counted", number)
        latest = before.agg(F.max("latest")).first()[0] if before else None
        month = F.trunc("disclosed_at", "month")
        closes = F.add_months(month, 1).cast("timestamp") + F.make_interval(days=F.lit(closed_after_days))
        rows = batch.withColumn("month", month).withColumn("late", F.coalesce(closes <= F.lit(latest), F.lit(False)))
        _write(rows.where("late").drop("late"), f"{result_root}/late", number)
        counts = rows.groupBy("month").agg(F.count_if(~F.col("late")).alias("disclosures"), F.count_if("late").alias("late_rows"), F.max("disclosed_at").alias("latest"))
        _write(counts, f"{result_root}/counted", number)

    return start_writer(dated.writeStream.foreachBatch(add), checkpoint, trigger)


def monthly_disclosures(spark: SparkSession, result_root: str) -> DataFrame:
    """Disclosures counted and rows that came too late, per month."""
    counts = spark.read.parquet(f"{result_root}/counted").groupBy("month")
    return counts.agg(F.sum("disclosures").alias("disclosures"), F.sum("late_rows").alias("late_rows"))


def late_disclosures(spark: SparkSession, result_root: str) -> DataFrame:
    """The rows that came after their month had closed."""
    return spark.read.parquet(f"{result_root}/late").drop("batch")


def start_amount_changes(
    spark: SparkSession, folder: str, schema: T.StructType, result_root: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Report each change of a line's current amount as disclosures arrive.

    A disclosure replaces the current one if it is later; older ones change nothing, whenever they arrive.  Replacements by an equal
    amount, to a relative 1e-9, are not reported.  Batches store the lines they changed, and read those of their own lines only.
    """
    rows = read_stream(spark, folder, schema, files_per_batch)

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        new = dated_amounts(batch)
        before = _earlier(session, f"{result_root}/current", number)
        if before is None:
            new = new.withColumn("current", F.lit(None).cast("struct<at:timestamp,co2e:double>"))
        else:
            own = before.join(new.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi")
            held = own.groupBy(*LINE_KEY).agg(F.max(F.struct(F.col("disclosed_at").alias("at"), "co2e")).alias("current"))
            new = new.join(held, LINE_KEY, "left")
        later = new.where(F.col("current").isNull() | (F.col("disclosed_at") > F.col("current.at")))
        order = Window.partitionBy(*LINE_KEY).orderBy("disclosed_at")
        steps = later.withColumn("old_co2e", F.coalesce(F.lag("co2e").over(order), "current.co2e")).drop("current")
        _write(steps, f"{result_root}/current", number)

    return start_writer(rows.writeStream.foreachBatch(add), checkpoint, trigger)


def amount_changes(spark: SparkSession, result_root: str) -> DataFrame:
    """All reported changes: the line, the date of the new amount, and both amounts."""
    steps = spark.read.parquet(f"{result_root}/current").where("old_co2e is not null")
    differs = F.abs(F.col("co2e") - F.col("old_co2e")) > F.greatest(F.abs("co2e"), F.abs("old_co2e")) * TOLERANCE
    return steps.where(differs).select(*LINE_KEY, "disclosed_at", "old_co2e", F.col("co2e").alias("new_co2e"))
