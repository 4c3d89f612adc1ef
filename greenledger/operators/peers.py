"""Companies beside others of their industry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import expressions as X
from greenledger.operators.emissions import LATEST_SCOPE_BREAKDOWN_SQL

INDUSTRY_DIGITS = 4


def industry(naics_code: str | Column = "naics_code") -> Column:
    """The industry group of a NAICS code: its first four characters without outer white space and leading zeros."""
    return F.substring(F.ltrim(X.strip_ws(naics_code), F.lit("0")), 1, INDUSTRY_DIGITS)


def carbon_intensity_peers(company: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Each company's emissions per revenue beside the median of its industry, and its rank there, lowest first.

    ``breakdown`` holds a ``total`` in million metric tons per ticker; the intensity is in metric tons per million
    dollars.  Companies without emissions, revenue or industry take no part.  Equal intensities share a rank.
    """
    usable = company.where("revenue_usd_bn > 0 and naics_code is not null").join(breakdown.where("total > 0").select("ticker", "total"), "ticker")
    covered = usable.select("ticker", industry().alias("industry"), (F.col("total") * 1000 / F.col("revenue_usd_bn")).alias("intensity"))
    peers = Window.partitionBy("industry")
    return covered.select(
        "*", F.count("*").over(peers).alias("peers"), F.median("intensity").over(peers).alias("peer_median"),
        F.rank().over(peers.orderBy("intensity")).cast("long").alias("intensity_rank"),
    )


def emissions_subtotals(lines: DataFrame, company: DataFrame) -> DataFrame:
    """Emissions per reporting year by industry, company and scope, with subtotals at each level.

    ``lines`` holds ticker, reporting_year, scope and co2e_mt_norm.  ``level`` names what a row sums up, so that a subtotal
    differs from companies without an industry.  Lines are summed per company and scope before they are rolled up.
    """
    sums = lines.groupBy("reporting_year", "ticker", "scope").agg(F.sum("co2e_mt_norm").alias("co2e"))
    keyed = sums.join(company.select("ticker", industry().alias("industry")), "ticker")
    year, group, own, scope = (F.col(c) for c in ("reporting_year", "industry", "ticker", "scope"))
    levels = keyed.groupingSets([[year, group, own, scope], [year, group, own], [year, group], [year]], year, group, own, scope)
    rolled = levels.agg(
        (F.grouping("industry") + F.grouping("ticker") + F.grouping("scope")).alias("level"),
        F.sum("co2e").alias("co2e"), F.count_distinct("ticker").alias("companies"),
    )
    name = F.element_at(F.array(*map(F.lit, ("scope", "company", "industry", "total"))), F.col("level").cast("int") + 1)
    return rolled.select("reporting_year", name.alias("level"), "industry", "ticker", "scope", "co2e", "companies")


CARBON_INTENSITY_PEERS_SQL = f"""
WITH breakdown AS ({LATEST_SCOPE_BREAKDOWN_SQL}), covered AS (
  SELECT ticker, substr(ltrim(trim(naics_code), '0'), 1, 4) AS industry, total * 1000 / revenue_usd_bn AS intensity
  FROM company JOIN breakdown USING (ticker) WHERE total > 0 AND revenue_usd_bn > 0 AND naics_code IS NOT NULL
)
SELECT ticker, industry, intensity, COUNT(*) OVER i, MEDIAN(intensity) OVER i, RANK() OVER (PARTITION BY industry ORDER BY intensity)
FROM covered WINDOW i AS (PARTITION BY industry)
"""
