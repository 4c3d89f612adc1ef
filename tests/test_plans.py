"""Physical-plan properties: no Python evaluation, partial aggregation before
the shuffle of large tables, pruned Parquet scans and pushed filters."""

from __future__ import annotations

import re

import pytest

from greenledger.plans import jobs

BATCH_JOBS = [
    "esg_master", "company_scorecard", "fact_coverage_matrix", "scope3_share", "scope3_leaderboard",
    "scope3_report_lines", "pooled_scope3_share", "normalize_units", "normalized_scope_pivot",
    "missing_scope_report", "emissions_trend", "emissions_trend_projection", "emissions_exact_dedup",
    "surrogate_keys", "materiality_weights", "composite_check", "weighted_composite",
    "composite_mismatch_report", "latest_composite", "audit_trend", "sbti_coverage", "top_hotspots",
    "hotspot_cells", "risk_heatmap", "risk_heat_cells", "risk_preview", "top_n_hotspots", "risk_concentration",
    "risk_opportunity_pairs", "risk_opportunity_register", "dashboard_slice", "risk_level_summary",
    "hotspot_opportunity_coverage", "opportunity_value_summary", "check_not_null", "check_primary_key",
    "check_foreign_keys", "check_scope_domain", "check_year_range", "contract_report", "check_vocabularies",
    "check_score_ranges", "data_quality_report", "approx_scope3_share_quantiles", "approx_reporting_companies",
    "approx_co2e_quantiles", "cluster_risk_heatmap", "verified_emissions_share", "supplier_remediation", "scope3_target_gap",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name} evaluates Python: {marker}"


@pytest.mark.parametrize("name", ["scope3_share", "esg_master", "emissions_trend", "pooled_scope3_share",
                                  "emissions_exact_dedup", "missing_scope_report", "normalized_scope_pivot"])
def test_emissions_are_combined_before_the_shuffle(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    # The first aggregate above the emissions scan is a partial one, below an exchange.
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate\(keys=.*functions=\[(partial_|\])", plan), plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_of(jobs.scope3_share(spark, sf_small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"ticker", "reporting_year", "scope", "co2e_mt_million"}


def test_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(jobs.top_hotspots(spark, sf_small))
    assert "PushedFilters: [IsNotNull(likelihood), IsNotNull(impact)]" in plan
    plan = plan_of(jobs.check_scope_domain(spark, sf_small))
    assert "ReadSchema: struct<scope:int>" in plan
