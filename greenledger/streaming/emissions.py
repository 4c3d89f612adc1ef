"""Streaming emissions jobs: a running Scope 3 share per company-year, running
contract-violation counts, and a current table of disclosures that later
restatements replace.

Each job reads a folder of Parquet files as a stream and appends what a
micro-batch changed to a result folder, so a batch costs as much as its own rows.
Batches hold complete values from Spark's state store, or rows whose merge does
not depend on order; so a batch that is replayed after a restart never counts
twice.  The ``current`` functions read the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.functions import expressions as X
from greenledger.operators import contracts
from greenledger.operators import emissions as E

KEY = ["ticker", "reporting_year"]


CATCH_UP = {"availableNow": True}


def start_writer(writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``trigger`` takes DataStreamWriter.trigger keywords
    (default: process everything available, then stop)."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start()


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; ``files_per_batch`` limits a micro-batch, else it takes all
    that have arrived."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def append_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's rows under its own number.

    A batch writes its own rows and nothing else.  A replayed batch adds rows it
    has written before, which readers pick once.
    """
    rows.write.mode("append").parquet(f"{root}/batch={batch_id}")


def current(spark: SparkSession, root: str) -> DataFrame:
    """The current Scope 3 shares: for each company-year the row of its newest batch."""
    newest = F.max_by(F.struct("scope3", "total", "scope3_pct"), "batch").alias("row")
    return spark.read.parquet(root).groupBy(*KEY).agg(newest).select(*KEY, "row.*")


def current_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every disclosure line that has arrived."""
    return E.latest_disclosures(spark.read.parquet(root))


def current_violations(spark: SparkSession, root: str) -> DataFrame:
    """The contract counts of the newest batch."""
    return spark.read.parquet(root).groupBy("rule").agg(F.max_by("violations", "batch").alias("violations"))


def start_scope3_share(
    spark: SparkSession, folder: str, schema: T.StructType, result_root: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the per company-year Scope 3 share current as emission files arrive.

    Sums live in Spark's state store (one entry per company-year, no
    watermark, so late rows still count).  Each micro-batch emits the groups it
    changed with their complete sums; :func:`current` reads the newest row of each.
    """
    rows = read_stream(spark, folder, schema, files_per_batch)
    sums = rows.groupBy(*KEY).agg(
        F.sum(F.when(F.col("scope") == 3, F.col("co2e_mt_million")).otherwise(F.lit(0.0))).alias("scope3"),
        F.sum("co2e_mt_million").alias("total"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        shares = batch.select(*KEY, "scope3", "total", X.safe_pct("scope3", "total").alias("scope3_pct"))
        append_batch(shares, result_root, batch_id)

    return start_writer(sums.writeStream.outputMode("update").foreachBatch(merge), checkpoint, trigger)


def stream_scope3_share(
    spark: SparkSession, folder: str, schema: T.StructType, result_root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every available emission file, then return the result table."""
    start_scope3_share(spark, folder, schema, result_root, checkpoint, files_per_batch).awaitTermination()
    return current(spark, result_root)


def start_contract_violations(
    spark: SparkSession, folder: str, schema: T.StructType, result_root: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Running counts of emission contract violations over all rows that have arrived:
    scope_domain, year_range, unknown_unit and null_amount.

    One global aggregate in state; each micro-batch writes the complete counts.
    """
    rows = X.with_optional_columns(read_stream(spark, folder, schema, files_per_batch))
    counts = rows.agg(
        F.count_if(contracts.scope_violation()).alias("scope_domain"),
        F.count_if(contracts.year_violation()).alias("year_range"),
        F.count_if(~X.unit_known("unit")).alias("unknown_unit"),
        F.count_if(F.col("co2e_mt_million").isNull()).alias("null_amount"),
    )
    rules = ["scope_domain", "year_range", "unknown_unit", "null_amount"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        long_form = batch.select(*[F.col(r).cast("long").alias(r) for r in rules]).unpivot(
            [], rules, "rule", "violations"
        )
        append_batch(long_form, result_root, batch_id)

    return start_writer(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


CONTRACT_VIOLATION_COUNTS_SQL = """
SELECT 'scope_domain' AS rule, COUNT(*) FILTER (WHERE scope IS NOT NULL AND scope NOT IN (1, 2, 3)) AS violations
FROM scope_emissions
UNION ALL SELECT 'year_range', COUNT(*) FILTER (WHERE reporting_year < 2015 OR reporting_year > 2030) FROM scope_emissions
UNION ALL SELECT 'unknown_unit', COUNT(*) FILTER (WHERE unit IS NOT NULL AND trim(unit) NOT IN ('Mt', 'kt', 't'))
FROM scope_emissions
UNION ALL SELECT 'null_amount', COUNT(*) FILTER (WHERE co2e_mt_million IS NULL) FROM scope_emissions
"""


def stream_contract_violations(
    spark: SparkSession, folder: str, schema: T.StructType, result_root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every available emission file, then return the counts."""
    start_contract_violations(spark, folder, schema, result_root, checkpoint, files_per_batch).awaitTermination()
    return current_violations(spark, result_root)


def start_emissions_upsert(
    spark: SparkSession, folder: str, schema: T.StructType, result_root: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Collect a stream of disclosures for :func:`current_disclosures`: per disclosure line the
    latest ``disclosed_at`` wins (null earliest), ties to the larger amount, then
    the larger unit text.

    A batch is reduced to one row per line and written once.  Readers keep the
    greatest row per line under a fixed ordering, so an older disclosure that
    arrives late never replaces a newer one, and repeating a batch changes nothing.
    """
    rows = read_stream(spark, folder, schema, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(E.latest_disclosures(batch), result_root, batch_id)

    return start_writer(rows.writeStream.foreachBatch(merge), checkpoint, trigger)


def stream_emissions_upsert(
    spark: SparkSession, folder: str, schema: T.StructType, result_root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every available disclosure file, then return the current table."""
    start_emissions_upsert(spark, folder, schema, result_root, checkpoint, files_per_batch).awaitTermination()
    return current_disclosures(spark, result_root)
