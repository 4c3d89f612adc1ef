"""The history of emission disclosures: what restatements changed, what was known when, and how tables differ.

A line is what one source states for a company, year and scope.  Each of its dated amounts holds until the next one.
Amounts are in million metric tons; rows with an unknown unit, or without an amount, a scope, a source or a date, have no place in
a line's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import expressions as X
from greenledger.operators.emissions import EMISSION_COLUMNS, LINE_KEY

BURST_GAP_DAYS = 30


def dated_amounts(emissions: DataFrame) -> DataFrame:
    """(line, disclosed_at, co2e): the amounts of every line by date; of several on one date, the largest."""
    amount = F.col("co2e_mt_million") * X.unit_factor("unit")
    rows = emissions.withColumn("co2e", amount).dropna(subset=["scope", "source_disclosure", "disclosed_at", "co2e"])
    return rows.groupBy(*LINE_KEY, "disclosed_at").agg(F.max("co2e").alias("co2e"))


def restatement_impact(emissions: DataFrame) -> DataFrame:
    """Per company-year, the amounts first disclosed beside the current ones, and how many lines were restated."""
    amount = F.col("co2e_mt_million") * X.unit_factor("unit")
    rows = emissions.withColumn("co2e", amount).dropna(subset=["scope", "source_disclosure", "disclosed_at", "co2e"])
    lines = rows.groupBy(*LINE_KEY).agg(
        F.min(F.struct("disclosed_at", -F.col("co2e"))).alias("first"), F.max(F.struct("disclosed_at", "co2e")).alias("last")
    )
    restated = F.col("last.disclosed_at") > F.col("first.disclosed_at")
    totals = lines.groupBy("ticker", "reporting_year").agg(
        F.count("*").alias("lines"),
        F.count_if(restated).alias("restated_lines"),
        F.sum(-F.col("first.col2")).alias("first_co2e"),
        F.sum("last.co2e").alias("current_co2e"),
        F.max(F.when(restated, F.col("last.disclosed_at"))).alias("last_restated_at"),
    )
    ratio = F.try_divide("current_co2e", F.nullif("first_co2e", F.lit(0.0)))
    return totals.withColumn("restated_ratio", ratio).select(
        "ticker", "reporting_year", "lines", "restated_lines", "first_co2e", "current_co2e", "restated_ratio", "last_restated_at"
    )


def emissions_as_known(emissions: DataFrame, first_year: int = 2016, last_year: int = 2026) -> DataFrame:
    """Per company-year, its emissions as they were known at the end of each calendar year, before later restatements.

    A line's last amount of a calendar year holds from the end of that year until the year before its next one; of several on one
    date, the largest counts.  One sort by line and date finds these amounts, and each company-year is summed up for all calendar
    years at once, so a task holds company-years in memory, not lines.
    """
    amount = F.col("co2e_mt_million") * X.unit_factor("unit")
    rows = emissions.select(*LINE_KEY, "disclosed_at", amount.alias("co2e"), F.year("disclosed_at").alias("known"))
    following = F.lead("known").over(Window.partitionBy(*LINE_KEY).orderBy("disclosed_at", "co2e"))
    dated = rows.dropna(subset=["scope", "source_disclosure", "disclosed_at", "co2e"]).withColumn("following", following)
    yearly = dated.where("following is null or following > known")
    last = F.coalesce(F.col("following") - 1, F.lit(last_year))
    years = range(first_year, last_year + 1)
    sums = []
    for year in years:
        held = F.lit(year).between(F.col("known"), last)
        sums += [F.count_if(held).alias(f"lines_{year}"), F.sum(F.when(held, F.col("co2e"))).alias(f"co2e_{year}")]
    known = yearly.groupBy("ticker", "reporting_year").agg(*sums)
    each = F.array(*[F.struct(F.lit(y).alias("as_of_year"), F.col(f"lines_{y}").alias("lines"), F.col(f"co2e_{y}").alias("co2e")) for y in years])
    return known.select("ticker", "reporting_year", F.inline(each)).where("lines > 0")


def restatement_bursts(emissions: DataFrame, gap_days: int = BURST_GAP_DAYS) -> DataFrame:
    """Periods in which a company restated emission lines with less than ``gap_days`` between one and the next.

    Restatements are summed up per company and day before the gaps are searched, so a company with millions of lines
    gives that window no more rows than there are days.
    """
    history = Window.partitionBy(*LINE_KEY).orderBy("disclosed_at")
    changes = dated_amounts(emissions).withColumn("replaced", F.lag("co2e").over(history)).where("replaced is not null")
    changes = changes.withColumn("day", F.to_date("disclosed_at"))
    days = changes.groupBy("ticker", "day").agg(F.min("disclosed_at").alias("first_at"), F.max("disclosed_at").alias("last_at"))
    order = Window.partitionBy("ticker").orderBy("day")
    begins = F.col("first_at") >= F.lag("last_at").over(order) + F.make_interval(days=F.lit(gap_days))
    days = days.withColumn("begins", F.coalesce(begins, F.lit(True)))
    days = days.select("ticker", "day", F.sum(F.col("begins").cast("int")).over(order).alias("burst"))
    bursts = changes.join(days, ["ticker", "day"]).groupBy("ticker", "burst").agg(
        F.min("disclosed_at").alias("first_at"),
        F.max("disclosed_at").alias("last_at"),
        F.count("*").alias("restatements"),
        F.count_distinct("reporting_year", "scope", "source_disclosure").alias("lines"),
        F.sum("replaced").alias("replaced_co2e"),
        F.sum("co2e").alias("restated_co2e"),
    )
    return bursts.drop("burst")


def reload_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that two versions of the emissions table hold a different number of times, with both numbers.

    ``change`` is 'added' where the old version has no row of the row's line, 'removed' where the new one has none, else 'changed'.
    Null keys equal each other.  Both versions are counted in one aggregate, so nothing is compared row by row.
    """
    sides = [X.with_optional_columns(df).select(*EMISSION_COLUMNS, F.lit(a).alias("a"), F.lit(b).alias("b")) for df, a, b in ((old, 1, 0), (new, 0, 1))]
    copies = sides[0].union(sides[1]).groupBy(*EMISSION_COLUMNS).agg(F.sum("a").alias("old_copies"), F.sum("b").alias("new_copies"))
    line = Window.partitionBy(*LINE_KEY)
    had, has = F.max("old_copies").over(line) > 0, F.max("new_copies").over(line) > 0
    change = F.when(~had, "added").when(~has, "removed").otherwise("changed")
    return copies.withColumn("change", change).where("old_copies <> new_copies")


# The same results in SQL, over the table registered under its own name.

DATED_AMOUNTS_SQL = """
dated AS (
  SELECT ticker, reporting_year, scope, source_disclosure, disclosed_at,
         MAX(co2e_mt_million * CASE WHEN unit IS NULL OR trim(unit) = 'Mt' THEN 1.0 WHEN trim(unit) = 'kt' THEN 0.001 ELSE 0.000001 END) AS co2e
  FROM scope_emissions
  WHERE scope IS NOT NULL AND source_disclosure IS NOT NULL AND disclosed_at IS NOT NULL AND co2e_mt_million IS NOT NULL
    AND (unit IS NULL OR trim(unit) IN ('Mt', 'kt', 't'))
  GROUP BY ALL
)"""

RESTATEMENT_IMPACT_SQL = f"""
WITH {DATED_AMOUNTS_SQL}, lines AS (
  SELECT ticker, reporting_year, COUNT(*) > 1 AS restated, ARG_MIN(co2e, disclosed_at) AS first_co2e,
         ARG_MAX(co2e, disclosed_at) AS current_co2e, MAX(disclosed_at) AS last_at
  FROM dated GROUP BY ticker, reporting_year, scope, source_disclosure
)
SELECT ticker, reporting_year, COUNT(*), COUNT(*) FILTER (restated), SUM(first_co2e), SUM(current_co2e),
       SUM(current_co2e) / NULLIF(SUM(first_co2e), 0), MAX(last_at) FILTER (restated)
FROM lines GROUP BY ticker, reporting_year
"""

EMISSIONS_AS_KNOWN_SQL = f"""
WITH {DATED_AMOUNTS_SQL}, held AS (
  SELECT ticker, reporting_year, y.as_of_year, ARG_MAX(co2e, disclosed_at) AS co2e
  FROM dated JOIN (SELECT CAST(UNNEST(range(2016, 2027)) AS INTEGER) AS as_of_year) y ON year(disclosed_at) <= y.as_of_year
  GROUP BY ticker, reporting_year, scope, source_disclosure, y.as_of_year
)
SELECT ticker, reporting_year, as_of_year, COUNT(*) AS lines, SUM(co2e) AS co2e FROM held GROUP BY ALL
"""

RESTATEMENT_BURSTS_SQL = f"""
WITH {DATED_AMOUNTS_SQL}, changes AS (
  SELECT *, LAG(co2e) OVER (PARTITION BY ticker, reporting_year, scope, source_disclosure ORDER BY disclosed_at) AS replaced
  FROM dated QUALIFY replaced IS NOT NULL
), gaps AS (
  SELECT *, COALESCE(disclosed_at >= LAG(disclosed_at) OVER (PARTITION BY ticker ORDER BY disclosed_at) + INTERVAL 30 DAY, true) AS begins
  FROM changes
), bursts AS (
  SELECT *, SUM(begins::INT) OVER (PARTITION BY ticker ORDER BY disclosed_at RANGE UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT ticker, MIN(disclosed_at), MAX(disclosed_at), COUNT(*), COUNT(DISTINCT (reporting_year, scope, source_disclosure)), SUM(replaced), SUM(co2e)
FROM bursts GROUP BY ticker, burst
"""
