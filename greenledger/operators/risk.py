"""Risk-matrix operators: likelihood-by-impact scoring, hotspots, heat-map tables,
per-group rankings, concentration shares and the risk-to-opportunity register.

The inherent score is always recomputed as likelihood times impact; a supplied
score is ignored.  Risk cells are grouped per company and year (about thirty
cells each), so per-group windows stay small; the ranking window is also cut
by Spark's window group limit before the shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from greenledger import model
from greenledger.functions import expressions as X

KEY = ["ticker", "reporting_year"]


def scored(risks: DataFrame) -> DataFrame:
    """Risk rows with ``inherent_score`` recomputed from the ratings."""
    return risks.withColumn("inherent_score", X.inherent_score())


def hotspots(risks: DataFrame, threshold: int = model.HOTSPOT_THRESHOLD) -> DataFrame:
    """Risk rows whose recomputed score is at least ``threshold``."""
    return scored(risks).where(F.col("inherent_score") >= threshold)


def top_hotspots(risks: DataFrame, threshold: int = model.HOTSPOT_THRESHOLD) -> DataFrame:
    """Company hotspots over all years, highest first; ties by ticker, stage, risk type."""
    # risk_id, unique per row, ends the order so that range partitioning can
    # split any run of equal keys (such as many copies of one cell).
    return (
        hotspots(risks, threshold)
        .orderBy(F.desc("inherent_score"), "ticker", "stage", "risk_type", "risk_id")
        .select("ticker", "stage", "risk_type", "inherent_score", "narrative")
    )


TOP_HOTSPOTS_SQL = """
SELECT ticker, stage, risk_type, likelihood * impact AS inherent_score, narrative
FROM risk_matrix
WHERE likelihood * impact >= 18
ORDER BY inherent_score DESC, ticker, stage, risk_type
"""


def hotspot_cells(risks: DataFrame, threshold: int = model.HOTSPOT_THRESHOLD) -> DataFrame:
    """Hotspot cells with their ratings and recomputed score, per company and year."""
    return (
        hotspots(risks, threshold)
        .select("risk_id", *KEY, "stage", "risk_type", "likelihood", "impact", "inherent_score")
        .orderBy(F.desc("inherent_score"), "ticker", "reporting_year", "stage", "risk_type", "risk_id")
    )


HOTSPOT_CELLS_SQL = """
SELECT risk_id, ticker, reporting_year, stage, risk_type, likelihood, impact,
       likelihood * impact AS inherent_score
FROM risk_matrix
WHERE likelihood * impact >= 18
ORDER BY inherent_score DESC, ticker, reporting_year, stage, risk_type
"""


def risk_heat_cells(risks: DataFrame, emphasis: int = model.ELEVATED_THRESHOLD) -> DataFrame:
    """Heat-map cell attributes: integer label, emphasis flag and position on the 0-25 scale."""
    s = X.inherent_score()
    return risks.select(
        "risk_id",
        *KEY,
        "stage",
        "risk_type",
        s.alias("inherent_score"),
        s.alias("label"),
        (s >= emphasis).alias("emphasised"),
        (s.cast("double") / F.lit(float(model.SCORE_SCALE_MAX))).alias("intensity"),
    )


RISK_HEAT_CELLS_SQL = """
SELECT risk_id, ticker, reporting_year, stage, risk_type,
       likelihood * impact AS inherent_score, likelihood * impact AS label,
       likelihood * impact >= 15 AS emphasised,
       CAST(likelihood * impact AS DOUBLE) / 25.0 AS intensity
FROM risk_matrix
"""


def risk_heatmap(
    risks: DataFrame,
    by: Sequence[str] = ("ticker", "reporting_year"),
    stages: Sequence[tuple[str, str]] = model.STAGE_COLUMNS,
    report: str | Observation = "risk_heatmap",
) -> DataFrame:
    """Heat-map table: per group and risk type, one column per stage holding the score.

    Where a (group, stage, risk type) occurs more than once, its highest score stands; the number of such
    cells is reported as the metric ``repeated_cells`` of the observation ``report`` once the result is
    computed.  The pivot is a single conditional aggregate with a fixed column list, so it needs one shuffle.
    """
    by = list(by)
    known = [name for name, _ in stages]
    cells = risks.where(F.col("stage").isin(*known)).select(*by, "stage", "risk_type", X.inherent_score().alias("s"))
    aggs = []
    for name, column in stages:
        hit = F.col("stage") == name
        aggs.append(F.max(F.when(hit, F.col("s"))).alias(column))
        aggs.append(F.count_if(hit).alias(f"_n_{column}"))
    ordered = cells.groupBy(*by, "risk_type").agg(*aggs).orderBy(*[F.asc_nulls_first(c) for c in (*by, "risk_type")])
    # Counted after the sort, whose sampling of ranges reads its input twice.
    repeated = sum((F.col(f"_n_{column}") > 1).cast("int") for _, column in stages)
    observed = ordered.observe(report, F.coalesce(F.sum(repeated), F.lit(0)).alias("repeated_cells"))
    return observed.select(*by, "risk_type", *[column for _, column in stages])


RISK_HEATMAP_SQL = """
SELECT ticker, reporting_year, risk_type,
       MAX(CASE WHEN stage = 'Active Ingredient Synthesis' THEN likelihood * impact END) AS active_ingredient_synthesis,
       MAX(CASE WHEN stage = 'Cold-Chain Distribution' THEN likelihood * impact END) AS cold_chain_distribution,
       MAX(CASE WHEN stage = 'Final Delivery' THEN likelihood * impact END) AS final_delivery,
       MAX(CASE WHEN stage = 'Formulation & Fill' THEN likelihood * impact END) AS formulation_fill,
       MAX(CASE WHEN stage = 'Ingredient Sourcing' THEN likelihood * impact END) AS ingredient_sourcing,
       MAX(CASE WHEN stage = 'Packaging' THEN likelihood * impact END) AS packaging
FROM risk_matrix
WHERE stage IN ('Active Ingredient Synthesis', 'Cold-Chain Distribution', 'Final Delivery',
                'Formulation & Fill', 'Ingredient Sourcing', 'Packaging')
GROUP BY ticker, reporting_year, risk_type
ORDER BY ticker NULLS FIRST, reporting_year NULLS FIRST, risk_type
"""


def cluster_risk_heatmap(
    risks: DataFrame,
    stages: Sequence[tuple[str, str]] = model.STAGE_COLUMNS,
    vocabulary=model.RISK_TYPES,
) -> DataFrame:
    """Cluster heat map of the table-wide latest risk year: one row per canonical risk
    type, one column per stage holding the mean recomputed score over all companies.

    Risk types are mapped to their canonical label (aliases and case folded;
    unmapped values keep their stored text).  Cells are averaged, so repeated
    cells weigh in as often as they occur; rows without a score are skipped.
    One conditional aggregate, combined on the map side.
    """
    from greenledger.operators.emissions import latest_year

    latest = risks.where(F.col("reporting_year") == latest_year(risks))
    label = F.coalesce(X.vocabulary_label(F.col("risk_type"), vocabulary), F.col("risk_type"))
    cells = latest.select(label.alias("risk_type"), "stage", X.inherent_score().alias("s"))
    aggs = [F.avg(F.when(F.col("stage") == name, F.col("s"))).alias(column) for name, column in stages]
    return (
        cells.groupBy("risk_type")
        .agg(*aggs)
        .select(latest_year(risks).cast("int").alias("reporting_year"), "risk_type", *[c for _, c in stages])
        .orderBy("risk_type")
    )


CLUSTER_RISK_HEATMAP_SQL = """
WITH latest AS (
  SELECT COALESCE(CASE
           WHEN lower(trim(risk_type)) IN ('environmental', 'env') THEN 'Environmental'
           WHEN lower(trim(risk_type)) IN ('carbon') THEN 'Carbon'
           WHEN lower(trim(risk_type)) IN ('social') THEN 'Social'
           WHEN lower(trim(risk_type)) IN ('governance', 'gov') THEN 'Governance'
           WHEN lower(trim(risk_type)) IN ('operational', 'op') THEN 'Operational' END, risk_type) AS risk_type,
         stage, likelihood * impact AS s
  FROM risk_matrix WHERE reporting_year = (SELECT MAX(reporting_year) FROM risk_matrix)
)
SELECT (SELECT CAST(MAX(reporting_year) AS INTEGER) FROM risk_matrix) AS reporting_year, risk_type,
       AVG(CASE WHEN stage = 'Active Ingredient Synthesis' THEN s END) AS active_ingredient_synthesis,
       AVG(CASE WHEN stage = 'Cold-Chain Distribution' THEN s END) AS cold_chain_distribution,
       AVG(CASE WHEN stage = 'Final Delivery' THEN s END) AS final_delivery,
       AVG(CASE WHEN stage = 'Formulation & Fill' THEN s END) AS formulation_fill,
       AVG(CASE WHEN stage = 'Ingredient Sourcing' THEN s END) AS ingredient_sourcing,
       AVG(CASE WHEN stage = 'Packaging' THEN s END) AS packaging
FROM latest GROUP BY risk_type ORDER BY risk_type
"""


def risk_preview(risks: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` risk rows in natural-key order, with the recomputed score.

    ``orderBy().limit()`` plans as a top-k: each task keeps its own first n
    rows and only those are merged.
    """
    order = [F.asc_nulls_first(c) for c in ("ticker", "reporting_year", "stage", "risk_type", "risk_id")]
    return (
        risks.select(
            "risk_id",
            *KEY,
            "stage",
            "risk_type",
            X.inherent_score().alias("inherent_score"),
            "likelihood",
            "impact",
            "narrative",
        )
        .orderBy(*order)
        .limit(n)
    )


RISK_PREVIEW_SQL = """
SELECT risk_id, ticker, reporting_year, stage, risk_type, likelihood * impact AS inherent_score,
       likelihood, impact, narrative
FROM risk_matrix
ORDER BY ticker NULLS FIRST, reporting_year NULLS FIRST, stage NULLS FIRST,
         risk_type NULLS FIRST, risk_id NULLS FIRST
LIMIT 10
"""


def top_n_hotspots(risks: DataFrame, n: int = 3, by: Sequence[str] = ("ticker", "reporting_year")) -> DataFrame:
    """The ``n`` highest-scoring cells of each group, ranked 1..n.

    Ties go by stage, then risk type, then risk id.  ``row_number() <= n`` lets
    Spark insert a partial window group limit before the shuffle, so a group
    with many rows sends only its top ``n`` per task across the network.
    """
    by = list(by)
    s = scored(risks).where(F.col("inherent_score").isNotNull())
    order = [F.desc("inherent_score"), F.asc("stage"), F.asc("risk_type"), F.asc("risk_id")]
    if not by:
        ranked = s.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = s.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(
            F.col("rank") <= n
        )
    return ranked.select("risk_id", *by, "stage", "risk_type", "inherent_score", F.col("rank").cast("int"))


TOP_N_HOTSPOTS_SQL = """
SELECT risk_id, ticker, reporting_year, stage, risk_type, inherent_score, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT * EXCLUDE (inherent_score), likelihood * impact AS inherent_score,
         ROW_NUMBER() OVER (PARTITION BY ticker, reporting_year
                            ORDER BY likelihood * impact DESC, stage, risk_type,
                                     risk_id) AS rank
  FROM risk_matrix WHERE likelihood * impact IS NOT NULL
) WHERE rank <= 3
"""


def risk_concentration(
    risks: DataFrame, dim: str = "stage", by: Sequence[str] = ("ticker", "reporting_year"), measure: str | None = None
) -> DataFrame:
    """Each ``dim`` value's share of the total score of its group.

    The measure defaults to the recomputed inherent score; pass
    ``measure='residual_score'`` for the share after controls.
    """
    by = list(by)
    value = X.inherent_score() if measure is None else F.col(measure)
    per = risks.groupBy(*by, dim).agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("score"))
    group_total = F.sum("score").over(Window.partitionBy(*by))
    return per.select(
        *by, dim, "score", X.safe_pct(F.col("score").cast("double"), group_total.cast("double")).alias("share_pct")
    )


RISK_CONCENTRATION_SQL = """
WITH per AS (
  SELECT ticker, reporting_year, stage, CAST(COALESCE(SUM(likelihood * impact), 0) AS BIGINT) AS score
  FROM risk_matrix GROUP BY ticker, reporting_year, stage
)
SELECT ticker, reporting_year, stage, score,
       CAST(score AS DOUBLE) / NULLIF(CAST(SUM(score) OVER (PARTITION BY ticker, reporting_year) AS DOUBLE), 0) * 100
         AS share_pct
FROM per
"""

OPPORTUNITY_PAIR_COLUMNS = [
    "opp_id",
    "opp_name",
    "impact_class",
    "quantified_value_usd_m",
    "framework_alignment",
    "recommended_action",
]


def risk_opportunity_pairs(
    risks: DataFrame, opportunities: DataFrame, threshold: int = model.HOTSPOT_THRESHOLD
) -> DataFrame:
    """Each hotspot with every opportunity registered against it; unpaired hotspots once."""
    hot = hotspots(risks, threshold).select("risk_id", *KEY, "stage", "risk_type", "inherent_score")
    opp = opportunities.where(F.col("risk_id").isNotNull()).select("risk_id", *OPPORTUNITY_PAIR_COLUMNS)
    return hot.join(opp, "risk_id", "left").select(
        "risk_id", *KEY, "stage", "risk_type", "inherent_score", *OPPORTUNITY_PAIR_COLUMNS
    )


RISK_OPPORTUNITY_PAIRS_SQL = """
SELECT r.risk_id, r.ticker, r.reporting_year, r.stage, r.risk_type, r.likelihood * r.impact AS inherent_score,
       o.opp_id, o.opp_name, o.impact_class, o.quantified_value_usd_m, o.framework_alignment, o.recommended_action
FROM risk_matrix r
LEFT JOIN opportunity o ON o.risk_id = r.risk_id
WHERE r.likelihood * r.impact >= 18
"""


def risk_opportunity_register(opportunities: DataFrame, risks: DataFrame) -> DataFrame:
    """Every registered opportunity with the risk it answers, its value and its action.
    Values are copied as stored.

    The risk table is first cut down to the risks some opportunity names (a
    semi-join against the opportunities' distinct risk ids, which adaptive
    execution broadcasts when they are few), so the large risk table and its
    long narratives are not shuffled for the join.
    """
    wanted = opportunities.where(F.col("risk_id").isNotNull()).select("risk_id").distinct()
    risk_side = risks.join(wanted, "risk_id", "left_semi").select(
        F.col("risk_id").alias("_rid"), "stage", "risk_type", F.col("narrative").alias("risk")
    )
    return opportunities.join(risk_side, opportunities["risk_id"] == risk_side["_rid"], "left").select(
        "opp_id",
        opportunities["ticker"],
        "risk_id",
        "stage",
        "risk_type",
        "risk",
        F.col("opp_name").alias("opportunity"),
        "framework_alignment",
        "quantified_value_usd_m",
        "quantified_pct_reduction",
        F.col("recommended_action").alias("action"),
    )


REGISTER_RECORD_SCHEMA = "risk string, tcfd_class string, opportunity string, quantified_value string, action string"


def register_from_records(spark, records) -> DataFrame:
    """A risk-to-opportunity register written by hand: each record gives the risk, its
    climate-disclosure class (Transition, Physical or Regulatory), the paired
    opportunity, its quantified value as text and the next action.  Values are
    kept as given; nothing is computed."""
    return spark.createDataFrame([tuple(r) for r in records], REGISTER_RECORD_SCHEMA)


RISK_OPPORTUNITY_REGISTER_SQL = """
SELECT o.opp_id, o.ticker, o.risk_id, r.stage, r.risk_type, r.narrative AS risk, o.opp_name AS opportunity,
       o.framework_alignment, o.quantified_value_usd_m, o.quantified_pct_reduction, o.recommended_action AS action
FROM opportunity o
LEFT JOIN risk_matrix r ON o.risk_id = r.risk_id
"""


def dashboard_slice(
    risks: DataFrame,
    tickers: DataFrame | Sequence[str],
    levels: Sequence[str] = ("critical", "elevated"),
) -> DataFrame:
    """Risk rows of chosen companies at chosen risk levels, each with its level.

    ``tickers`` is a list or a one-column DataFrame of tickers (such as the
    company table); a DataFrame is applied with a left-semi join, so the list
    may be as large as the company table.
    """
    s = scored(risks).withColumn("risk_level", X.risk_level())
    s = s.where(F.col("risk_level").isin(*levels))
    if isinstance(tickers, DataFrame):
        chosen = tickers.select(F.col(tickers.columns[0]).alias("ticker")).where(F.col("ticker").isNotNull())
        s = s.join(chosen, "ticker", "left_semi")
    else:
        s = s.where(F.col("ticker").isin(*tickers))
    return s.select("risk_id", *KEY, "stage", "risk_type", "inherent_score", "risk_level")


DASHBOARD_SLICE_SQL = """
SELECT risk_id, ticker, reporting_year, stage, risk_type, inherent_score,
       CASE WHEN inherent_score >= 18 THEN 'critical' ELSE 'elevated' END AS risk_level
FROM (SELECT * EXCLUDE (inherent_score), likelihood * impact AS inherent_score FROM risk_matrix)
WHERE inherent_score >= 15 AND ticker IN (SELECT ticker FROM company)
"""


def risk_level_summary(risks: DataFrame) -> DataFrame:
    """Number of risk cells per company, year and risk level ('unscored' when not rated)."""
    return (
        risks.select(*KEY, X.risk_level(X.inherent_score(), unscored="unscored").alias("risk_level"))
        .groupBy(*KEY, "risk_level")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


RISK_LEVEL_SUMMARY_SQL = """
SELECT ticker, reporting_year,
       CASE WHEN likelihood * impact IS NULL THEN 'unscored'
            WHEN likelihood * impact >= 18 THEN 'critical'
            WHEN likelihood * impact >= 15 THEN 'elevated'
            ELSE 'normal' END AS risk_level,
       COUNT(*) AS cells
FROM risk_matrix
GROUP BY ALL
"""


def hotspot_opportunity_coverage(
    risks: DataFrame, opportunities: DataFrame, threshold: int = model.HOTSPOT_THRESHOLD
) -> DataFrame:
    """Per company, how many hotspot risks have at least one paired opportunity.

    Opportunities are reduced to their distinct risk ids before a left join,
    so a risk with several opportunities is counted once.
    """
    hot = hotspots(risks, threshold).select("ticker", "risk_id")
    answered = (
        opportunities.where(F.col("risk_id").isNotNull())
        .select("risk_id")
        .distinct()
        .withColumn("_paired", F.lit(1))
    )
    return (
        hot.join(answered, "risk_id", "left")
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("hotspots"), F.count("_paired").alias("paired"))
        .select(
            "ticker", "hotspots", "paired", (F.col("paired") * F.lit(100.0) / F.col("hotspots")).alias("pct_paired")
        )
    )


HOTSPOT_OPPORTUNITY_COVERAGE_SQL = """
SELECT ticker, COUNT(*) AS hotspots,
       COUNT(*) FILTER (WHERE risk_id IN (SELECT risk_id FROM opportunity WHERE risk_id IS NOT NULL)) AS paired,
       COUNT(*) FILTER (WHERE risk_id IN (SELECT risk_id FROM opportunity WHERE risk_id IS NOT NULL))
         * 100.0 / COUNT(*) AS pct_paired
FROM risk_matrix
WHERE likelihood * impact >= 18
GROUP BY ticker
"""


def opportunity_value_summary(opportunities: DataFrame) -> DataFrame:
    """Opportunity count, total quantified value and mean reduction per framework and impact class."""
    return opportunities.groupBy("framework_alignment", "impact_class").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.sum("quantified_value_usd_m").alias("value_usd_m"),
        F.avg("quantified_pct_reduction").alias("mean_pct_reduction"),
    )


OPPORTUNITY_VALUE_SUMMARY_SQL = """
SELECT framework_alignment, impact_class, COUNT(*) AS opportunities,
       SUM(quantified_value_usd_m) AS value_usd_m, AVG(quantified_pct_reduction) AS mean_pct_reduction
FROM opportunity
GROUP BY ALL
"""


def residual_risk_drivers(risks: DataFrame, vocabulary=model.RISK_TYPES) -> DataFrame:
    """Residual risk of the whole cluster per year, stage and risk type, with the fewest cells that hold half of it.

    Stored residual scores are added up over all companies; risk types go by their canonical label, unknown ones
    together as null.  ``in_top_half`` marks a row as long as the better ranks hold less than half of the year's total.
    The windows run over the sums, a few dozen rows per year.
    """
    cells = risks.groupBy("reporting_year", "stage", X.vocabulary_label("risk_type", vocabulary).alias("risk_type"))
    cells = cells.agg(F.coalesce(F.sum("residual_score"), F.lit(0)).cast("long").alias("residual"))
    year = Window.partitionBy("reporting_year")
    ranked = year.orderBy(F.desc("residual"), "stage", F.asc_nulls_last("risk_type"))
    total, running = F.sum("residual").over(year), F.sum("residual").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    share = lambda part: X.safe_pct_scaled_first(part.cast("double"), total.cast("double"))
    return cells.select(
        "*", share(F.col("residual")).alias("share_pct"), F.row_number().over(ranked).alias("driver_rank"), share(running).alias("running_pct"),
        ((running - F.col("residual")) * 2 < total).alias("in_top_half"),
    )


def compound_touchpoints(risks: DataFrame, elevated: int = model.ELEVATED_THRESHOLD, vocabulary=model.RISK_TYPES) -> DataFrame:
    """Stages where three kinds of elevated risk meet in one company, with the number and share of such companies.

    Each company's risks are reduced to its set of elevated types per stage first.
    """
    label = X.vocabulary_label("risk_type", vocabulary)
    high = F.when(X.inherent_score() >= elevated, label)
    own = risks.groupBy("reporting_year", "stage", "ticker").agg(F.collect_set(high).alias("types"))
    combinations = F.array(*[F.array(*map(F.lit, three)) for three in itertools.combinations(sorted(vocabulary), 3)])
    met = F.filter(combinations, lambda three: F.size(F.array_intersect(three, F.col("types"))) == 3)
    rated = own.groupBy("reporting_year", "stage").agg(F.count("*").alias("rated"))
    found = own.select("reporting_year", "stage", F.explode(met).alias("three")).groupBy("reporting_year", "stage", F.array_join("three", ", ").alias("risk_types"))
    found = found.agg(F.count("*").alias("companies")).join(rated, ["reporting_year", "stage"])
    return found.select("reporting_year", "stage", "risk_types", "companies", X.safe_pct_scaled_first("companies", "rated").alias("share_pct"))


def risk_level_moves(risks: DataFrame, vocabulary=model.RISK_TYPES) -> DataFrame:
    """How risk cells moved between levels since their last assessment, per year and canonical risk type.

    A cell is a company's stage and risk type; its highest score of a year sets its level.  Rows without a score or a known
    risk type are left out, and a cell's first year is compared with nothing.
    """
    label = X.vocabulary_label("risk_type", vocabulary)
    cells = scored(risks).withColumn("risk_type", label).where("inherent_score is not null and risk_type is not null")
    cells = cells.groupBy("ticker", "stage", "risk_type", "reporting_year").agg(F.max("inherent_score").alias("score"))
    before = F.lag("score").over(Window.partitionBy("ticker", "stage", "risk_type").orderBy("reporting_year"))
    moves = cells.withColumn("before", before).where("before is not null")
    moves = moves.groupBy("reporting_year", "risk_type", X.risk_level("before").alias("from_level"), X.risk_level("score").alias("to_level"))
    moves = moves.agg(F.count("*").alias("cells"))
    compared = F.sum("cells").over(Window.partitionBy("reporting_year", "risk_type", "from_level"))
    return moves.withColumn("share_pct", F.col("cells") * 100 / compared)


_LABELLED_SQL = """
labelled AS (
  SELECT * REPLACE (CASE WHEN lower(trim(risk_type)) IN ('environmental', 'env') THEN 'Environmental'
                         WHEN lower(trim(risk_type)) = 'carbon' THEN 'Carbon' WHEN lower(trim(risk_type)) = 'social' THEN 'Social'
                         WHEN lower(trim(risk_type)) IN ('governance', 'gov') THEN 'Governance'
                         WHEN lower(trim(risk_type)) IN ('operational', 'op') THEN 'Operational' END AS risk_type,
                    likelihood * impact AS inherent_score)
  FROM risk_matrix
)"""

RESIDUAL_RISK_DRIVERS_SQL = f"""
WITH {_LABELLED_SQL}, cells AS (
  SELECT reporting_year, stage, risk_type, CAST(COALESCE(SUM(residual_score), 0) AS BIGINT) AS residual FROM labelled GROUP BY ALL
), ranked AS (
  SELECT *, SUM(residual) OVER (PARTITION BY reporting_year) AS total,
         CAST(ROW_NUMBER() OVER w AS INTEGER) AS driver_rank, SUM(residual) OVER (w ROWS UNBOUNDED PRECEDING) AS running
  FROM cells WINDOW w AS (PARTITION BY reporting_year ORDER BY residual DESC, stage, risk_type NULLS LAST)
)
SELECT reporting_year, stage, risk_type, residual, residual * 100.0 / NULLIF(total, 0), driver_rank, running * 100.0 / NULLIF(total, 0),
       (running - residual) * 2 < total
FROM ranked
"""

COMPOUND_TOUCHPOINTS_SQL = f"""
WITH {_LABELLED_SQL}, high AS (
  SELECT DISTINCT reporting_year, stage, ticker, risk_type FROM labelled WHERE inherent_score >= 15 AND risk_type IS NOT NULL
), rated AS (
  SELECT reporting_year, stage, COUNT(DISTINCT ticker) AS n FROM risk_matrix GROUP BY ALL
)
SELECT a.reporting_year, a.stage, a.risk_type || ', ' || b.risk_type || ', ' || c.risk_type, COUNT(*), COUNT(*) * 100.0 / ANY_VALUE(n)
FROM high a JOIN high b USING (reporting_year, stage, ticker) JOIN high c USING (reporting_year, stage, ticker) JOIN rated USING (reporting_year, stage)
WHERE a.risk_type < b.risk_type AND b.risk_type < c.risk_type
GROUP BY a.reporting_year, a.stage, a.risk_type, b.risk_type, c.risk_type
"""

RISK_LEVEL_MOVES_SQL = f"""
WITH {_LABELLED_SQL}, levels AS (
  SELECT ticker, stage, risk_type, reporting_year,
         CASE WHEN MAX(inherent_score) >= 18 THEN 'critical' WHEN MAX(inherent_score) >= 15 THEN 'elevated' ELSE 'normal' END AS to_level
  FROM labelled WHERE inherent_score IS NOT NULL AND risk_type IS NOT NULL GROUP BY ticker, stage, risk_type, reporting_year
), moves AS (
  SELECT *, LAG(to_level) OVER (PARTITION BY ticker, stage, risk_type ORDER BY reporting_year) AS from_level FROM levels QUALIFY from_level IS NOT NULL
)
SELECT reporting_year, risk_type, from_level, to_level, COUNT(*),
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY reporting_year, risk_type, from_level)
FROM moves GROUP BY reporting_year, risk_type, from_level, to_level
"""
