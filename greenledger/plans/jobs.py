"""One job per analysis: each reads the stored tables under ``source_dir`` and
returns the result as a lazy DataFrame.

A job only wires tables to operators; the work lives in
:mod:`greenledger.operators`.  Every job reads whole tables, and Catalyst
prunes the columns and pushes the filters each job does not need into the
Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.operators import approx, contracts, disclosures, emissions, master, modeling, peers, risk, scores
from greenledger.plans import etl, trusted
from greenledger.session import work_dir
from greenledger.sources import catalog
from greenledger.sources.tables import Tables, dealt_out


def _t(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


# Company-by-year tables -------------------------------------------------------


def esg_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per company and emissions year."""
    t = _t(spark, source_dir)
    return master.esg_master(t.company, t.scope_emissions, t.pillar_score, t.supplier_audit)


def company_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dashboard row per company: its own latest Scope 3 share, latest composite, latest audit pass
    rate, latest-year hotspot count and target status."""
    t = _t(spark, source_dir)
    return master.company_scorecard(t.company, t.scope_emissions, t.pillar_score, t.supplier_audit, t.risk_matrix)


def fact_coverage_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every (ticker, year) in any fact table: rows per fact table and whether the company exists."""
    t = _t(spark, source_dir)
    return master.fact_coverage_matrix(t.company, t.scope_emissions, t.pillar_score, t.supplier_audit, t.risk_matrix)


# Emissions ----------------------------------------------------------------------


def scope3_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded Scope 3 share of every (ticker, reporting_year) group."""
    return emissions.scope3_share(_t(spark, source_dir).scope_emissions)


def scope3_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scope 3 share per ticker in the table-wide latest year, rounded to one decimal, highest first (nulls
    last, ties by ticker)."""
    return emissions.scope3_leaderboard(_t(spark, source_dir).scope_emissions)


def scope3_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leaderboard as report text, one padded line per ticker."""
    return emissions.scope3_report_lines(_t(spark, source_dir).scope_emissions)


def latest_scope_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-year amounts per ticker by scope, with total and unrounded Scope 3 share."""
    return emissions.latest_scope_breakdown(_t(spark, source_dir).scope_emissions)


def recent_scope_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current amounts by scope per company in the latest plausible year, beside the cluster's mean Scope 3
    share."""
    return emissions.recent_scope_breakdown(_t(spark, source_dir).scope_emissions)


def cluster_avg_scope3_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean of the per-company Scope 3 shares of the latest year (not the pooled ratio), with
    that year.  Fails where the breakdown fails."""
    return emissions.cluster_avg_scope3_share(_t(spark, source_dir).scope_emissions)


def pooled_scope3_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster-wide pooled Scope 3 share per year: all Scope 3 over all emissions."""
    return emissions.pooled_scope3_share(_t(spark, source_dir).scope_emissions)


def normalize_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every amount converted to million metric tons; rows with an unknown unit flagged."""
    return emissions.normalize_units(_t(spark, source_dir).scope_emissions)


def normalized_scope_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company-year and scope, the sum of amounts converted to million metric tons. Rows with an
    unknown unit or a null amount are left out."""
    return emissions.normalized_scope_pivot(_t(spark, source_dir).scope_emissions)


def missing_scope_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-years lacking a usable (non-null) amount for scope 1, 2 or 3."""
    return emissions.missing_scope_report(_t(spark, source_dir).scope_emissions)


def emissions_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change since the prior year and since the first reported year, per company and scope."""
    return emissions.emissions_trend(_t(spark, source_dir).scope_emissions)


def emissions_trend_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares straight line per (ticker, scope) over the yearly amounts, projected to
    ``target_year``.  Needs at least ``min_years`` years with an amount."""
    return emissions.emissions_trend_projection(_t(spark, source_dir).scope_emissions)


def scope3_target_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company, projected 2030 Scope 3 emissions against a 14% cut from its first reported year."""
    return emissions.scope3_target_gap(_t(spark, source_dir).scope_emissions)


def emissions_exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each exactly repeated row (nulls in the same place are equal)."""
    return emissions.emissions_exact_dedup(_t(spark, source_dir).scope_emissions)


def verified_emissions_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each company-year's emissions that a third party verified."""
    return emissions.verified_emissions_share(_t(spark, source_dir).scope_emissions)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number rows with dense ids 1..N: rows of one ticker get consecutive ids and tickers come in
    ascending order; the order within a ticker is open."""
    return emissions.surrogate_keys(_t(spark, source_dir).scope_emissions)


def restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much later restatements changed the emissions each company first disclosed for a year."""
    return disclosures.restatement_impact(_t(spark, source_dir).scope_emissions)


def emissions_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company-year's emissions as they were known at the end of every calendar year."""
    rows = _t(spark, source_dir).scope_emissions
    return disclosures.emissions_as_known(dealt_out(rows, rows, "ticker", "reporting_year"))


def restatement_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a company restated many emission lines in quick succession."""
    return disclosures.restatement_bursts(_t(spark, source_dir).scope_emissions)


def carbon_intensity_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company's emissions per unit of revenue beside its industry peers, in the latest plausible year."""
    t = _t(spark, source_dir)
    return peers.carbon_intensity_peers(t.company, emissions.latest_scope_breakdown(t.scope_emissions))


def emissions_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted emissions by industry, company and scope for every reporting year, with subtotals."""
    t = _t(spark, source_dir)
    return peers.emissions_subtotals(trusted.current_lines(trusted.classified_emissions(t.scope_emissions, t.company)), t.company)


def emissions_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted yearly emissions of every company and scope, with skipped years estimated."""
    t = _t(spark, source_dir)
    classified = trusted.classified_emissions(t.scope_emissions, t.company)
    return trusted.filled_emissions(trusted.current_lines(dealt_out(classified, t.scope_emissions, "ticker", "reporting_year", "scope")))


def trusted_master_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine bad disclosures, repair tickers, apply restatements, align units and publish the master table."""
    return trusted.build(spark, _t(spark, source_dir), work_dir(spark, "trusted"))


def reporting_span_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of companies that reported in any span of years, from stored yearly summaries."""
    root = work_dir(spark, "company_sketches")
    etl.add_company_sketches(_t(spark, source_dir).scope_emissions, root)
    return approx.span_companies(spark.read.parquet(root))


# Scores and audits -------------------------------------------------------------


def materiality_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored pillar weights, unchanged."""
    return scores.materiality_weights(_t(spark, source_dir).sasb_weights)


def composite_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored composite beside the composite recomputed with the default weights."""
    return scores.composite_check(_t(spark, source_dir).pillar_score)


def weighted_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every composite recomputed from the weights stored in the weights table."""
    t = _t(spark, source_dir)
    return scores.weighted_composite(t.pillar_score, t.sasb_weights)


def composite_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score rows whose stored composite differs from the recomputation by more than ``threshold`` (half
    the stored precision)."""
    return scores.composite_mismatch_report(_t(spark, source_dir).pillar_score)


def latest_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored composite of each company in the table-wide latest score year."""
    t = _t(spark, source_dir)
    return scores.latest_composite(t.company, t.pillar_score)


def audit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass-rate change per year and share of suppliers flagged high risk, per company."""
    return scores.audit_trend(_t(spark, source_dir).supplier_audit)


def supplier_remediation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of high-risk suppliers that were remediated, per company and year."""
    return scores.supplier_remediation(_t(spark, source_dir).supplier_audit)


def sbti_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many companies have a validated science-based climate target."""
    return scores.sbti_coverage(_t(spark, source_dir).company)


# Risk ---------------------------------------------------------------------------


def top_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company hotspots over all years, highest first; ties by ticker, stage, risk type."""
    return risk.top_hotspots(_t(spark, source_dir).risk_matrix)


def hotspot_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotspot cells with their ratings and recomputed score, per company and year."""
    return risk.hotspot_cells(_t(spark, source_dir).risk_matrix)


def risk_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heat-map table: per group and risk type, one column per stage holding the score."""
    return risk.risk_heatmap(_t(spark, source_dir).risk_matrix)


def risk_heat_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heat-map cell attributes: integer label, emphasis flag and position on the 0-25 scale."""
    return risk.risk_heat_cells(_t(spark, source_dir).risk_matrix)


def risk_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ``n`` risk rows in natural-key order, with the recomputed score."""
    return risk.risk_preview(_t(spark, source_dir).risk_matrix)


def top_n_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` highest-scoring cells of each group, ranked 1..n."""
    return risk.top_n_hotspots(_t(spark, source_dir).risk_matrix)


def risk_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ``dim`` value's share of the total score of its group."""
    return risk.risk_concentration(_t(spark, source_dir).risk_matrix)


def risk_opportunity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hotspot with every opportunity registered against it; unpaired hotspots once."""
    t = _t(spark, source_dir)
    return risk.risk_opportunity_pairs(t.risk_matrix, t.opportunity)


def risk_opportunity_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every registered opportunity with the risk it answers, its value and its action. Values are copied
    as stored."""
    t = _t(spark, source_dir)
    return risk.risk_opportunity_register(t.opportunity, t.risk_matrix)


def dashboard_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical and elevated risks of every company in the company table."""
    t = _t(spark, source_dir)
    return risk.dashboard_slice(t.risk_matrix, t.company.select("ticker"))


def risk_level_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of risk cells per company, year and risk level ('unscored' when not rated)."""
    return risk.risk_level_summary(_t(spark, source_dir).risk_matrix)


def hotspot_opportunity_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company, how many hotspot risks have at least one paired opportunity."""
    t = _t(spark, source_dir)
    return risk.hotspot_opportunity_coverage(t.risk_matrix, t.opportunity)


def opportunity_value_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunity count, total quantified value and mean reduction per framework and impact class."""
    return risk.opportunity_value_summary(_t(spark, source_dir).opportunity)


def cluster_risk_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster heat map of the table-wide latest risk year: one row per canonical risk type, one column per
    stage holding the mean recomputed score over all companies."""
    return risk.cluster_risk_heatmap(_t(spark, source_dir).risk_matrix)


def residual_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rated risk row with its stored residual score and the model's prediction."""
    return modeling.residual_risk_predictions(_t(spark, source_dir).risk_matrix)


def residual_risk_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which few stage and risk-type cells hold half of the cluster's residual risk, per year."""
    return risk.residual_risk_drivers(_t(spark, source_dir).risk_matrix)


def compound_risk_touchpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages where three kinds of elevated risk meet in one company, and how common each combination is."""
    return risk.compound_touchpoints(_t(spark, source_dir).risk_matrix)


def risk_level_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """How risks moved between normal, elevated and critical from one assessment to the next."""
    return risk.risk_level_moves(_t(spark, source_dir).risk_matrix)


# Contracts ------------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in every required column, one row per (table, column).  Empty text is not null."""
    return contracts.check_not_null(_t(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate key values of declared keys and of the fact tables' natural keys."""
    return contracts.check_primary_key(_t(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row, per declared reference."""
    return contracts.check_foreign_keys(_t(spark, source_dir))


def check_scope_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emission rows whose non-null scope is not 1, 2 or 3."""
    return contracts.check_scope_domain(_t(spark, source_dir).scope_emissions)


def check_year_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emission rows whose non-null reporting year lies outside [year_min, year_max]."""
    return contracts.check_year_range(_t(spark, source_dir).scope_emissions)


def contract_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate mode: computing the result fails when either contract has violations."""
    return contracts.contract_gate(_t(spark, source_dir).scope_emissions, gate=True)


def contract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mode of the gate: both counts, never failing."""
    return contracts.contract_gate(_t(spark, source_dir).scope_emissions, gate=False)


def check_vocabularies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical label of every distinct stored value of each controlled column, with its row count; values
    with no label get a null label."""
    return contracts.check_vocabularies(_t(spark, source_dir))


def unknown_vocabulary_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of each controlled column hold a value outside its vocabulary."""
    return contracts.unknown_label_counts(contracts.check_vocabularies(_t(spark, source_dir)))


def check_score_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null scores and ratings outside their inclusive ranges, one row per column."""
    return contracts.check_score_ranges(_t(spark, source_dir))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every load-time rule over all tables as (table_name, rule, violations)."""
    return contracts.data_quality_report(_t(spark, source_dir))


# Approximate summaries -------------------------------------------------------------


def approx_scope3_share_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles and median of the per-company Scope 3 shares of each year."""
    return approx.scope3_share_quantiles(_t(spark, source_dir).scope_emissions)


def approx_reporting_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct reporting tickers per year (HyperLogLog++)."""
    return approx.reporting_companies(_t(spark, source_dir).scope_emissions)


def approx_co2e_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of normalized amounts per scope (1-3, known unit)."""
    return approx.co2e_quantiles(_t(spark, source_dir).scope_emissions)


# Stores, exports and views ---------------------------------------------------------
# These jobs write under the session's work folder (spark.checkpoint.dir) and
# return what a reader of the written output sees.


def master_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the master table as an ordered CSV and read the export back with types."""
    t = _t(spark, source_dir)
    path = work_dir(spark, "exports") + "/esg_master.csv"
    etl.export_master_csv(master.esg_master(t.company, t.scope_emissions, t.pillar_score, t.supplier_audit), path)
    return etl.read_master_csv(spark, path)


def emissions_partitioned_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store emissions partitioned by reporting year; rows read back per year."""
    root = work_dir(spark, "emissions_by_year")
    catalog.store_partitioned(_t(spark, source_dir).scope_emissions, root)
    return (
        catalog.read_partitioned(spark, root)
        .groupBy("reporting_year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def validated_emissions_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every emission row, commit published and quarantined rows together,
    and return the committed rows."""
    t = _t(spark, source_dir)
    root = work_dir(spark, "emissions_published")
    etl.publish_validated_emissions(t.scope_emissions, t.company, root)
    return catalog.read_partitioned(spark, root).select(*etl.PUBLISH_COLUMNS)


def named_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the three named views and count the rows each returns."""
    etl.register_views(_t(spark, source_dir))
    return etl.view_row_counts(spark)


def schema_bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create any missing table under ``source_dir`` and report every table's columns and rows."""
    return catalog.bootstrap(spark, source_dir)
