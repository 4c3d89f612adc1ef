"""Pillar-score and supplier-audit operators: composite recomputation and checks,
latest composites, audit trends and climate-target coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger import model
from greenledger.functions import expressions as X
from greenledger.operators.emissions import latest_year

KEY = ["ticker", "reporting_year"]


def materiality_weights(weights: DataFrame) -> DataFrame:
    """The stored pillar weights, unchanged."""
    return weights.select("pillar", F.col("weight").cast("double").alias("weight"), "rationale")


MATERIALITY_WEIGHTS_SQL = "SELECT pillar, CAST(weight AS DOUBLE) AS weight, rationale FROM sasb_weights"


def composite_check(scores: DataFrame) -> DataFrame:
    """Stored composite beside the composite recomputed with the default weights."""
    return scores.select(
        "ticker", "pillar_e", "pillar_s", "pillar_g", "composite", X.weighted_composite().alias("composite_check")
    )


COMPOSITE_CHECK_SQL = """
SELECT ticker, pillar_e, pillar_s, pillar_g, composite,
       0.40 * pillar_e + 0.35 * pillar_s + 0.25 * pillar_g AS composite_check
FROM pillar_score
"""


def stored_weights(weights: DataFrame) -> dict[str, F.Column]:
    """The weight of each pillar as a scalar subquery over the weights table (null if absent).

    The weights stay in the plan as one-row subqueries, so no join and no
    driver round trip is needed to apply them.
    """
    return {
        p: weights.where(F.col("pillar") == p).select(F.max(F.col("weight").cast("double"))).scalar()
        for p in ("E", "S", "G")
    }


def weighted_composite(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Every composite recomputed from the weights stored in the weights table."""
    return scores.select(
        *KEY,
        "pillar_e",
        "pillar_s",
        "pillar_g",
        X.weighted_composite(weights=stored_weights(weights)).alias("composite_calc"),
    )


WEIGHTED_COMPOSITE_SQL = """
SELECT ticker, reporting_year, pillar_e, pillar_s, pillar_g,
       (SELECT MAX(weight) FROM sasb_weights WHERE pillar = 'E') * pillar_e
     + (SELECT MAX(weight) FROM sasb_weights WHERE pillar = 'S') * pillar_s
     + (SELECT MAX(weight) FROM sasb_weights WHERE pillar = 'G') * pillar_g AS composite_calc
FROM pillar_score
"""


def composite_mismatch_report(scores: DataFrame, threshold: float = 0.05, slack: float = 1e-9) -> DataFrame:
    """Score rows whose stored composite differs from the recomputation by more than
    ``threshold`` (half the stored precision)."""
    calc = X.weighted_composite()
    return (
        scores.where(
            F.col("composite").isNotNull()
            & F.col("pillar_e").isNotNull()
            & F.col("pillar_s").isNotNull()
            & F.col("pillar_g").isNotNull()
        )
        .select(*KEY, "composite", calc.alias("composite_check"))
        .withColumn("diff", F.col("composite") - F.col("composite_check"))
        .where(F.abs("diff") > F.lit(threshold + slack))
    )


COMPOSITE_MISMATCH_REPORT_SQL = """
SELECT ticker, reporting_year, composite, composite_check, composite - composite_check AS diff
FROM (SELECT *, 0.40 * pillar_e + 0.35 * pillar_s + 0.25 * pillar_g AS composite_check FROM pillar_score)
WHERE composite IS NOT NULL AND pillar_e IS NOT NULL AND pillar_s IS NOT NULL AND pillar_g IS NOT NULL
  AND ABS(composite - composite_check) > 0.05 + 1e-9
"""


def latest_composite(company: DataFrame, scores: DataFrame) -> DataFrame:
    """Stored composite of each company in the table-wide latest score year.

    The latest year is taken over the whole score table before the join, so
    when only unknown tickers hold that year the result is empty.
    """
    latest = scores.where(F.col("reporting_year") == latest_year(scores))
    return company.select("ticker", "name", "hq_city").join(
        latest.select("ticker", "composite", "reporting_year"), "ticker", "inner"
    ).select("name", "hq_city", "composite", "reporting_year")



def audit_trend(audits: DataFrame) -> DataFrame:
    """Pass-rate change per year and share of suppliers flagged high risk, per company.

    Exact repeats count once.  The yearly aggregate comes first, so the
    per-ticker window holds one row per year.
    """
    # Dedup and yearly sums are partial (map-side) aggregates, so even a
    # ticker holding a large share of the rows is combined before each shuffle.
    distinct = audits.select(
        "ticker",
        "reporting_year",
        "pass_rate_pct",
        "suppliers_total",
        "suppliers_flagged_high_risk",
        "suppliers_remediated",
    ).dropDuplicates()
    both = F.col("suppliers_total").isNotNull() & F.col("suppliers_flagged_high_risk").isNotNull()
    yearly = distinct.groupBy(*KEY).agg(
        F.avg("pass_rate_pct").alias("pass_rate_pct"),
        F.sum(F.when(both, F.col("suppliers_flagged_high_risk"))).alias("_flagged"),
        F.sum(F.when(both, F.col("suppliers_total"))).alias("_total"),
    )
    w = Window.partitionBy("ticker").orderBy("reporting_year")
    prev_year = F.lag("reporting_year").over(w)
    prev_rate = F.lag("pass_rate_pct").over(w)
    return yearly.select(
        *KEY,
        "pass_rate_pct",
        F.when(prev_year == F.col("reporting_year") - 1, F.col("pass_rate_pct") - prev_rate).alias("change_pts"),
        X.safe_pct(F.col("_flagged").cast("double"), F.col("_total").cast("double")).alias("flagged_pct"),
    )


AUDIT_TREND_SQL = """
WITH d AS (
  SELECT DISTINCT ticker, reporting_year, pass_rate_pct, suppliers_total, suppliers_flagged_high_risk,
         suppliers_remediated FROM supplier_audit
), y AS (
  SELECT ticker, reporting_year, AVG(pass_rate_pct) AS pass_rate_pct,
         SUM(CASE WHEN suppliers_total IS NOT NULL AND suppliers_flagged_high_risk IS NOT NULL
                  THEN suppliers_flagged_high_risk END) AS flagged,
         SUM(CASE WHEN suppliers_total IS NOT NULL AND suppliers_flagged_high_risk IS NOT NULL
                  THEN suppliers_total END) AS total
  FROM d GROUP BY ticker, reporting_year
)
SELECT ticker, reporting_year, pass_rate_pct,
       CASE WHEN LAG(reporting_year) OVER w = reporting_year - 1
            THEN pass_rate_pct - LAG(pass_rate_pct) OVER w END AS change_pts,
       CAST(flagged AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100 AS flagged_pct
FROM y
WINDOW w AS (PARTITION BY ticker ORDER BY reporting_year)
"""


def supplier_remediation(audits: DataFrame) -> DataFrame:
    """Share of high-risk suppliers that were remediated, per company and year.

    Exact repeated rows count once.  Sums run over rows with both counts
    present; remediation_pct is null when no supplier was flagged.
    """
    both = F.col("suppliers_flagged_high_risk").isNotNull() & F.col("suppliers_remediated").isNotNull()
    distinct = audits.select(
        "ticker", "reporting_year", "pass_rate_pct", "suppliers_total", "suppliers_flagged_high_risk",
        "suppliers_remediated",
    ).dropDuplicates()
    return (
        distinct.groupBy(*KEY)
        .agg(
            F.sum(F.when(both, F.col("suppliers_flagged_high_risk"))).alias("flagged"),
            F.sum(F.when(both, F.col("suppliers_remediated"))).alias("remediated"),
        )
        .select(
            *KEY,
            "flagged",
            "remediated",
            X.safe_pct(F.col("remediated").cast("double"), F.col("flagged").cast("double")).alias("remediation_pct"),
        )
    )


SUPPLIER_REMEDIATION_SQL = """
WITH d AS (
  SELECT DISTINCT ticker, reporting_year, pass_rate_pct, suppliers_total, suppliers_flagged_high_risk,
         suppliers_remediated FROM supplier_audit
)
SELECT ticker, reporting_year,
       SUM(CASE WHEN suppliers_flagged_high_risk IS NOT NULL AND suppliers_remediated IS NOT NULL
                THEN suppliers_flagged_high_risk END) AS flagged,
       SUM(CASE WHEN suppliers_flagged_high_risk IS NOT NULL AND suppliers_remediated IS NOT NULL
                THEN suppliers_remediated END) AS remediated,
       CAST(SUM(CASE WHEN suppliers_flagged_high_risk IS NOT NULL AND suppliers_remediated IS NOT NULL
                     THEN suppliers_remediated END) AS DOUBLE)
         / NULLIF(CAST(SUM(CASE WHEN suppliers_flagged_high_risk IS NOT NULL AND suppliers_remediated IS NOT NULL
                               THEN suppliers_flagged_high_risk END) AS DOUBLE), 0) * 100 AS remediation_pct
FROM d GROUP BY ticker, reporting_year
"""


def sbti_coverage(company: DataFrame) -> DataFrame:
    """How many companies have a validated science-based climate target."""
    return company.agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("sbti_validated") == 1).alias("validated"),
    ).select(
        "companies",
        "validated",
        F.try_divide(F.col("validated") * F.lit(100.0), F.nullif(F.col("companies"), F.lit(0))).alias("pct"),
    )


SBTI_COVERAGE_SQL = """
SELECT COUNT(*) AS companies,
       COUNT(*) FILTER (WHERE sbti_validated = 1) AS validated,
       COUNT(*) FILTER (WHERE sbti_validated = 1) * 100.0 / NULLIF(COUNT(*), 0) AS pct
FROM company
"""

DEFAULT_WEIGHT_ROWS = model.PILLAR_WEIGHTS
