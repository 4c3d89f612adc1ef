"""The trusted master table: bad disclosures quarantined, tickers repaired, restatements applied, units aligned.

* :func:`build` makes it from the stored tables.
* :func:`refresh` brings it up to date with a new delivery and reports every company-year that changed.

All writes are new committed versions, so readers keep the old tables until the new ones are complete, and a rerun gives the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenledger import model
from greenledger.functions import expressions as X
from greenledger.operators import emissions
from greenledger.operators.master import KEY, MASTER_COLUMNS, scope_pivot
from greenledger.plans import etl
from greenledger.sources import storage

FACTS = ("scope_emissions", "pillar_score", "supplier_audit")
MEASURES = [c for c in MASTER_COLUMNS if c not in KEY]


def repair_tickers(facts: DataFrame, company: DataFrame) -> DataFrame:
    """Fact rows under their company's ticker, and ``_known``, whether there is such a company.

    A row belongs to the company with exactly its ticker, else to the only company with that ticker but for case and outer
    white space; a ticker that fits several companies that way fits none.  Only the distinct tickers of the facts are compared.
    """
    plain = F.lower(X.strip_ws("ticker")).alias("_plain")
    tickers = company.select("ticker").where("ticker is not null").distinct()
    unique = tickers.groupBy(plain).agg(F.count("*").alias("n"), F.first("ticker").alias("_company")).where("n = 1")
    stray = facts.select("ticker").distinct().join(tickers, "ticker", "left_anti").select(F.col("ticker").alias("_stored"), plain)
    names = tickers.select(F.col("ticker").alias("_stored"), F.col("ticker").alias("_company"))
    names = names.union(stray.join(unique, "_plain").select("_stored", "_company"))
    found = facts.join(names, F.col("ticker") == F.col("_stored"), "left")
    own = {"ticker": F.coalesce("_company", "ticker"), "_known": F.col("_company").isNotNull()}
    return found.withColumns(own).drop("_stored", "_company")


def classified_emissions(rows: DataFrame, company: DataFrame) -> DataFrame:
    """Emission rows under their company's ticker, each published or quarantined with a reason."""
    return etl.with_status(repair_tickers(X.with_optional_columns(rows), company), F.col("_known"))


def current_lines(classified: DataFrame) -> DataFrame:
    """The good emission rows that count, with their amount in million metric tons in ``co2e_mt_norm``."""
    lines = emissions.counting_disclosures(classified.where("status = 'published'"))
    return lines.withColumn("co2e_mt_norm", F.col("co2e_mt_million") * X.unit_factor("unit"))


def _yearly_means(facts: DataFrame, company: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Means per company-year over the distinct fact rows."""
    rows = repair_tickers(facts, company).where("_known").distinct()
    return rows.groupBy(*KEY).agg(*[F.avg(column).alias(name) for column, name in measures.items()])


def trusted_master(company: DataFrame, lines: DataFrame, scores: DataFrame, audits: DataFrame) -> DataFrame:
    """One row per company and year with current emission lines; companies without any have one row with a null year."""
    pivot = scope_pivot(lines.select(*KEY, "scope", F.col("co2e_mt_norm").alias("co2e_mt_million")))
    pillars = _yearly_means(scores, company, {c: c for c in ("pillar_e", "pillar_s", "pillar_g", "composite")})
    compliance = _yearly_means(audits, company, {"pass_rate_pct": "supplier_compliance_pct"})
    facts = pivot.join(pillars, KEY, "left").join(compliance, KEY, "left")
    wide = company.select("ticker", "name", "hq_city", "sbti_validated").join(facts, "ticker", "left")
    wide = wide.withColumn("total_co2e", X.total_strict("scope1", "scope2", "scope3"))
    return wide.withColumn("scope3_pct", X.round1(X.safe_pct_scaled_first("scope3", "total_co2e"))).select(*MASTER_COLUMNS)


def build(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Build the trusted master from the tables and publish it under ``root``; returns the published table.

    Writes ``quarantine`` (bad emission rows with reasons, repeats once), ``emissions`` (the rows that count), ``master``, and the
    master once more as ``master.csv``.
    """
    company = tables["company"]
    classified = classified_emissions(tables["scope_emissions"], company)
    bad = classified.where("status = 'quarantined'").select(*emissions.EMISSION_COLUMNS, "reason").distinct()
    storage.commit_version(spark, f"{root}/quarantine", bad)
    lines = spark.read.parquet(storage.commit_version(spark, f"{root}/emissions", current_lines(classified)))
    wide = trusted_master(company, lines, tables["pillar_score"], tables["supplier_audit"])
    published = spark.read.parquet(storage.commit_version(spark, f"{root}/master", wide))
    etl.export_master_csv(published, f"{root}/master.csv")
    return published


def _differs(column: str) -> Column:
    """Whether a master column changed; numbers that agree to a relative 1e-9 are equal."""
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if column in ("name", "hq_city", "sbti_validated"):
        return ~old.eqNullSafe(new)
    near = F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * 1e-9
    return ~F.coalesce(near, old.isNull() & new.isNull())


def master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The company-years whose master row was added, removed or changed, with total emissions and composite of both versions."""
    old, new = (df.where("reporting_year is not null").withColumn("_here", F.lit(True)).alias(name) for df, name in ((old, "old"), (new, "new")))
    both = old.join(new, (F.col("old.ticker") == F.col("new.ticker")) & (F.col("old.reporting_year") == F.col("new.reporting_year")), "full")
    changed = F.lit(False)
    for column in MEASURES:
        changed = changed | _differs(column)
    change = F.when(F.col("old._here").isNull(), "added").when(F.col("new._here").isNull(), "removed").when(changed, "changed")
    measures = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("total_co2e", "composite") for side in ("old", "new")]
    keys = [F.coalesce(f"old.{c}", f"new.{c}").alias(c) for c in KEY]
    return both.select(*keys, change.alias("change"), *measures).where("change is not null")


def refresh(spark: SparkSession, root: str, delivery: Mapping[str, DataFrame]) -> DataFrame:
    """Add a delivery of companies and facts, publish the master anew and return what changed in it.

    The master always equals :func:`build` over all rows delivered so far, so quarantined rows count as soon as their company
    arrives.  Equal rows count once, so a delivery that is applied again changes nothing.
    """
    for name in ("company", *FACTS):
        delivery[name].write.mode("append").parquet(f"{root}/delivered/{name}")
    tables = {name: spark.read.parquet(f"{root}/delivered/{name}") for name in FACTS}
    tables["company"] = spark.read.parquet(f"{root}/delivered/company").distinct()
    before = storage.current_version(spark, f"{root}/master")
    new = build(spark, tables, root)
    return master_changes(spark.read.parquet(before) if before else new.limit(0), new)


def filled_emissions(lines: DataFrame) -> DataFrame:
    """Yearly emissions of every company and scope without holes: skipped years lie on the line between their neighbours.

    Nothing is estimated before the first or after the last reported year, and each scope is filled on its own.
    """
    yearly = lines.where(F.col("scope").isin(*model.VALID_SCOPES)).groupBy("ticker", "scope", "reporting_year").agg(F.sum("co2e_mt_norm").alias("own"))
    order = Window.partitionBy("ticker", "scope").orderBy("reporting_year")
    following = F.lead(F.struct("reporting_year", "own")).over(order)
    spans = yearly.where("own is not null").withColumn("next", following)
    last = F.coalesce(F.col("next.reporting_year") - 1, F.col("reporting_year"))
    each = spans.select("ticker", "scope", F.col("reporting_year").alias("begin"), "own", "next", F.explode(F.sequence("reporting_year", last)).alias("reporting_year"))
    passed = (F.col("reporting_year") - F.col("begin")) / (F.col("next.reporting_year") - F.col("begin"))
    estimated = F.col("reporting_year") > F.col("begin")
    amount = F.when(estimated, F.col("own") + (F.col("next.own") - F.col("own")) * passed).otherwise(F.col("own"))
    return each.select("ticker", "scope", "reporting_year", amount.alias("co2e"), estimated.alias("estimated"))


CURRENT_LINES_SQL = """
names AS (
  SELECT f.ticker AS stored, COALESCE(MAX(c.ticker) FILTER (c.ticker = f.ticker), CASE WHEN COUNT(c.ticker) = 1 THEN MAX(c.ticker) END) AS ticker
  FROM (SELECT ticker FROM scope_emissions UNION SELECT ticker FROM pillar_score UNION SELECT ticker FROM supplier_audit) f
  LEFT JOIN company c ON lower(trim(c.ticker)) = lower(trim(f.ticker)) GROUP BY f.ticker
), good AS (
  SELECT DISTINCT n.ticker, e.* EXCLUDE (ticker)
  FROM scope_emissions e JOIN names n ON e.ticker = n.stored AND n.ticker IS NOT NULL
  WHERE scope IN (1, 2, 3) AND reporting_year BETWEEN 2015 AND 2030 AND co2e_mt_million >= 0 AND (unit IS NULL OR trim(unit) IN ('Mt', 'kt', 't'))
), lines AS (
  SELECT *, co2e_mt_million * CASE trim(unit) WHEN 'kt' THEN 0.001 WHEN 't' THEN 0.000001 ELSE 1.0 END AS co2e
  FROM good
  QUALIFY source_disclosure IS NULL OR ROW_NUMBER() OVER (
      PARTITION BY ticker, reporting_year, scope, source_disclosure
      ORDER BY disclosed_at DESC NULLS LAST, co2e_mt_million DESC, unit DESC NULLS LAST) = 1
), sums AS (
  SELECT ticker, reporting_year, SUM(co2e) FILTER (scope = 1) AS scope1, SUM(co2e) FILTER (scope = 2) AS scope2, SUM(co2e) FILTER (scope = 3) AS scope3
  FROM lines GROUP BY ticker, reporting_year
)"""

TRUSTED_MASTER_SQL = f"""
WITH {CURRENT_LINES_SQL}, pillars AS (
  SELECT ticker, reporting_year, AVG(pillar_e) AS pillar_e, AVG(pillar_s) AS pillar_s, AVG(pillar_g) AS pillar_g, AVG(composite) AS composite
  FROM (SELECT DISTINCT n.ticker, s.* EXCLUDE (ticker) FROM pillar_score s JOIN names n ON s.ticker = n.stored) GROUP BY ALL
), audits AS (
  SELECT ticker, reporting_year, AVG(pass_rate_pct) AS supplier_compliance_pct
  FROM (SELECT DISTINCT n.ticker, a.* EXCLUDE (ticker) FROM supplier_audit a JOIN names n ON a.ticker = n.stored) GROUP BY ALL
)
SELECT c.ticker, name, hq_city, sbti_validated, reporting_year, scope1, scope2, scope3, scope1 + scope2 + scope3 AS total_co2e,
       CAST(ROUND(CAST(scope3 * 100.0 / NULLIF(scope1 + scope2 + scope3, 0) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS scope3_pct,
       pillar_e, pillar_s, pillar_g, composite, supplier_compliance_pct
FROM company c LEFT JOIN sums USING (ticker) LEFT JOIN pillars USING (ticker, reporting_year) LEFT JOIN audits USING (ticker, reporting_year)
"""

FILLED_EMISSIONS_SQL = f"""
WITH {CURRENT_LINES_SQL}, reported AS (
  SELECT ticker, scope, reporting_year, SUM(co2e) AS own FROM lines GROUP BY ALL
), years AS (
  SELECT ticker, scope, CAST(UNNEST(range(MIN(reporting_year), MAX(reporting_year) + 1)) AS INTEGER) AS reporting_year FROM reported GROUP BY ticker, scope
), near AS (
  SELECT y.*, MAX(r.reporting_year) FILTER (r.reporting_year <= y.reporting_year) AS a, MIN(r.reporting_year) FILTER (r.reporting_year >= y.reporting_year) AS b
  FROM years y JOIN reported r USING (ticker, scope) GROUP BY ALL
)
SELECT n.ticker, n.scope, n.reporting_year, CASE WHEN a = b THEN p.own ELSE p.own + (q.own - p.own) * (n.reporting_year - a) / (b - a) END, a < b
FROM near n JOIN reported p ON (n.ticker, n.scope, n.a) = (p.ticker, p.scope, p.reporting_year)
JOIN reported q ON (n.ticker, n.scope, n.b) = (q.ticker, q.scope, q.reporting_year)
"""

EMISSIONS_SUBTOTALS_SQL = f"""
WITH {CURRENT_LINES_SQL}, keyed AS (
  SELECT l.*, substr(ltrim(trim(naics_code), '0'), 1, 4) AS industry FROM lines l JOIN company USING (ticker)
)
SELECT reporting_year, 'scope', industry, ticker, scope, SUM(co2e), 1 FROM keyed GROUP BY reporting_year, industry, ticker, scope
UNION ALL SELECT reporting_year, 'company', industry, ticker, NULL, SUM(co2e), 1 FROM keyed GROUP BY reporting_year, industry, ticker
UNION ALL SELECT reporting_year, 'industry', industry, NULL, NULL, SUM(co2e), COUNT(DISTINCT ticker) FROM keyed GROUP BY reporting_year, industry
UNION ALL SELECT reporting_year, 'total', NULL, NULL, NULL, SUM(co2e), COUNT(DISTINCT ticker) FROM keyed GROUP BY reporting_year
"""
