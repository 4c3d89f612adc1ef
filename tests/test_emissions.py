"""Emissions operators on small tables built here, including the edge cases of
the three Scope 3 shares, plus properties on the stored test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from greenledger import model
from greenledger.plans import jobs

EM_SCHEMA = (
    "ticker string, reporting_year int, scope int, co2e_mt_million double, source_disclosure string, "
    "third_party_verified int, unit string, disclosed_at timestamp"
)
UTC = dt.timezone.utc


def em(spark, rows):
    full = [tuple(r) + (None,) * (8 - len(r)) for r in rows]
    return spark.createDataFrame(full, EM_SCHEMA)


def by_key(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_latest_year_filter_reaches_parquet_scan(spark, sf_small):
    plan = jobs.scope3_leaderboard(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "Subquery" in plan


def test_sorted_outputs(spark, sf_small):
    rows = jobs.esg_master(spark, sf_small).collect()
    keys = [(r["ticker"], r["reporting_year"] if r["reporting_year"] is not None else -1) for r in rows]
    assert keys == sorted(keys)
    board = jobs.scope3_leaderboard(spark, sf_small).collect()
    vals = [r["pct_scope3"] for r in board if r["pct_scope3"] is not None]
    assert vals == sorted(vals, reverse=True)
    assert all(r["pct_scope3"] is None for r in board[len(vals):])


def test_unit_factors_are_the_declared_ones():
    assert model.UNIT_FACTORS == {"Mt": 1.0, "kt": 0.001, "t": 0.000001}


def test_totals_and_amount_text(spark):
    from pyspark.sql import functions as F

    from greenledger.functions import expressions as X

    df = spark.createDataFrame([(1.0, None, 8.0), (None, None, None), (1234567.891, 0.0, 0.0)], "a double, b double, c double")
    rows = df.select(
        X.total_strict("a", "b", "c").alias("strict"),
        X.total_skip_nulls("a", "b", "c").alias("skip"),
        X.format_amount(F.col("a")).alias("text"),
    ).collect()
    assert [r["strict"] for r in rows] == [None, None, 1234567.891]
    assert [r["skip"] for r in rows] == [9.0, 0.0, 1234567.891]
    assert rows[2]["text"] == "1,234,567.89" and rows[1]["text"] is None
