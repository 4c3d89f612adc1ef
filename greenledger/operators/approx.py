"""Approximate summaries: quantiles and distinct counts with bounded error.

Each is a single aggregate whose per-task sketches merge on the reduce side,
so memory per group stays bounded however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger import model
from greenledger.functions import expressions as X
from greenledger.operators import emissions as E

# percentile_approx accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000


def scope3_share_quantiles(emissions: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate deciles and median of the per-company Scope 3 shares of each year."""
    shares = E.scope3_share(emissions).where(F.col("scope3_pct").isNotNull())
    q = F.percentile_approx("scope3_pct", [0.1, 0.5, 0.9], accuracy)
    return (
        shares.groupBy("reporting_year")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("companies"))
        .select(
            "reporting_year",
            F.col("_q")[0].alias("q10"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q90"),
            "companies",
        )
    )


def reporting_companies(emissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting tickers per year (HyperLogLog++)."""
    return (
        emissions.where(F.col("reporting_year").isNotNull())
        .groupBy("reporting_year")
        .agg(F.approx_count_distinct("ticker", rsd).alias("tickers"))
    )


def co2e_quantiles(emissions: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of normalized amounts per scope (1-3, known unit)."""
    norm = X.with_optional_columns(emissions).select(
        "scope", (F.col("co2e_mt_million") * X.unit_factor("unit")).alias("norm")
    ).where(F.col("scope").isin(*model.VALID_SCOPES) & F.col("norm").isNotNull())
    q = F.percentile_approx("norm", [0.5, 0.99], accuracy)
    return (
        norm.groupBy("scope")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
        .select("scope", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), "rows")
    )


# Sketches of 2^SKETCH_LOG_K registers tell distinct counts to about 1 %.
SKETCH_LOG_K = 14


def company_sketches(emissions: DataFrame) -> DataFrame:
    """One small summary of the reporting tickers per year.  Summaries of the same year can be merged."""
    return emissions.where("reporting_year is not null").groupBy("reporting_year").agg(F.hll_sketch_agg("ticker", SKETCH_LOG_K).alias("sketch"))


def span_companies(sketches: DataFrame, first_year: int = model.YEAR_MIN, last_year: int = model.YEAR_MAX) -> DataFrame:
    """Approximate number of different companies that reported in each span of years, from the yearly summaries alone.

    Each summary goes to the spans that hold its year; spans without any have 0.
    """
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    spans = sketches.sparkSession.range(1).select(F.explode(years).alias("from_year"))
    spans = spans.select("from_year", F.explode(F.sequence("from_year", F.lit(last_year))).alias("to_year"))
    own = sketches.where(F.col("reporting_year").between(first_year, last_year))
    own = own.withColumn("from_year", F.explode(F.sequence(F.lit(first_year), "reporting_year")))
    own = own.withColumn("to_year", F.explode(F.sequence("reporting_year", F.lit(last_year))))
    counted = own.groupBy("from_year", "to_year").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("companies"))
    return spans.join(counted, ["from_year", "to_year"], "left").fillna(0, ["companies"])
