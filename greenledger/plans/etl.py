"""Batch jobs that load, validate, publish and export.

* :func:`run_etl`: bootstrap the catalog, load the four source files,
  validate the emission contracts, export the master table and store the
  Scope 3 leaderboard.
* :func:`publish_validated_emissions`: classify incoming emission rows,
  quarantine the bad ones with a reason and publish the good ones in
  normalized units, in one committed write.
* :func:`register_views`: the named views SQL users query.
* :func:`export_master_csv`: the master table as an ordered CSV export.

Every write goes to a new committed version (see
:mod:`greenledger.sources.storage`), so a rerun after a stop or failure
leaves the same tables and export as an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from greenledger import model
from greenledger.functions import expressions as X
from greenledger.operators import approx, contracts, emissions, master, risk, scores
from greenledger.sources import catalog, csv_io, storage
from greenledger.sources.tables import Tables

log = logging.getLogger(__name__)

# Source file of each table the batch job loads, relative to its source folder.
SOURCE_FILES: dict[str, str] = {
    "company": "companies.csv",
    "pillar_score": "pillar_scores.csv",
    "scope_emissions": "emissions_5yr.csv",
    "supplier_audit": "supplier_audit.csv",
}



def master_order() -> list:
    """Export order of the master table: ticker, then year, nulls first."""
    return [F.asc_nulls_first("ticker"), F.asc_nulls_first("reporting_year")]


def export_master_csv(master_rows: DataFrame, path: str) -> tuple[str, int]:
    """Write the master table as one CSV file at ``path``, ordered by ticker, then year, nulls first.
    Returns the path and the number of rows written, counted during the write."""
    obs = Observation("master_export")
    counted = master_rows.orderBy(*master_order()).observe(obs, F.count(F.lit(1)).alias("rows"))
    return csv_io.export_csv(counted, path), int(obs.get["rows"])


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """The master export at ``path`` read back with its declared types, in export order."""
    return csv_io.read_export(spark, path, master_schema(spark), order_by=master_order())


def master_schema(spark: SparkSession):
    """Column names and types of the master table."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in model.TABLE_SCHEMAS.items()}
    return master.esg_master(
        empty["company"], empty["scope_emissions"], empty["pillar_score"], empty["supplier_audit"]
    ).schema


@dataclass(frozen=True)
class EtlRun:
    loads: DataFrame
    export: str | None
    exported_rows: int
    leaderboard: str | None


def run_etl(
    spark: SparkSession,
    source_dir: str,
    catalog_root: str,
    export_path: str,
    validate: bool = True,
    sources: Mapping[str, str] = SOURCE_FILES,
) -> EtlRun:
    """The whole batch job.

    1. Create the seven catalog tables if missing (weights seeded once).
    2. Read each table's CSV file into a new, not yet visible version; a
       missing file keeps the table's current rows.  A malformed file stops the
       run before anything becomes visible.
    3. With ``validate``, count scope and year violations in the emissions
       that would become current and raise
       :class:`~greenledger.operators.contracts.ContractViolation` with both
       counts; the catalog then keeps its previous rows and no export is made.
    4. Make the new versions of all loaded tables visible, one after the other.
    5. Export the master table as an ordered CSV and store the Scope 3
       leaderboard of the latest year as a report table.

    A failure before step 4 leaves the catalog as it was.  A stop during step 4
    can leave some tables new and others old until a rerun, which gives the same
    tables and export as an uninterrupted run.  Returns the
    per-table load report (table_name, status, rows), the export folder and
    its row count, and the leaderboard folder.
    """
    catalog.bootstrap(spark, catalog_root)
    results = [
        catalog.load_table(spark, f"{source_dir.rstrip('/')}/{file}", catalog_root, table, defer=True)
        for table, file in sources.items()
    ]
    staged = {r.table: r.version for r in results if r.version}
    if validate:
        if "scope_emissions" in staged:
            candidate = spark.read.parquet(staged["scope_emissions"])
        else:
            candidate = Tables(spark, catalog_root).scope_emissions
        rows = contracts.contract_gate(candidate, gate=False).collect()
        counts = {r["rule"]: int(r["violations"]) for r in rows}
        if any(counts.values()):
            raise contracts.ContractViolation(
                "emission contracts failed: " + ", ".join(f"{k}={v}" for k, v in counts.items())
            )
    for version in staged.values():
        storage.mark_committed(spark, version)
    loads = catalog.load_results_frame(spark, results)
    tables = Tables(spark, catalog_root)
    wide = master.esg_master(tables.company, tables.scope_emissions, tables.pillar_score, tables.supplier_audit)
    export, exported = export_master_csv(wide, export_path)
    board = emissions.scope3_leaderboard(tables.scope_emissions)
    report = storage.commit_version(spark, f"{catalog_root.rstrip('/')}/reports/scope3_leaderboard", board)
    log.info("export of %d rows committed at %s, leaderboard at %s", exported, export, report)
    return EtlRun(loads, export, exported, report)


# ---------------------------------------------------------------------------
# Validation and publishing

PUBLISH_COLUMNS = [*emissions.EMISSION_COLUMNS, "status", "reason", "co2e_mt_norm"]


def quarantine_reason(known: Column) -> Column:
    """The first check that an emission row fails, null if none; ``known`` tells whether its company exists.

    Checks in order: null_field, scope_domain, year_range, unknown_unit, negative_amount, unknown_ticker.
    """
    required = ["ticker", "reporting_year", "scope", "co2e_mt_million"]
    checks = [
        ("null_field", reduce(or_, [F.col(c).isNull() for c in required])),
        ("scope_domain", ~F.col("scope").isin(*model.VALID_SCOPES)),
        ("year_range", ~F.col("reporting_year").between(model.YEAR_MIN, model.YEAR_MAX)),
        ("unknown_unit", X.unit_factor("unit").isNull()),
        ("negative_amount", F.col("co2e_mt_million") < 0),
        ("unknown_ticker", ~known),
    ]
    return F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in checks])


def classify_emissions(rows: DataFrame, company: DataFrame) -> DataFrame:
    """Each emission row with status ('published' or 'quarantined'), the first failing
    check as reason, and the normalized amount when published.

    The ticker check is a left join against the distinct company tickers,
    which adaptive execution broadcasts when the company table is small.
    """
    rows = X.with_optional_columns(rows)
    known = company.select(F.col("ticker").alias("_known")).where("_known is not null").distinct()
    return with_status(rows.join(known, F.col("ticker") == F.col("_known"), "left"), F.col("_known").isNotNull())


def with_status(rows: DataFrame, known: Column) -> DataFrame:
    """Emission rows with their status, reason and normalized amount."""
    reason = quarantine_reason(known)
    return rows.select(*emissions.EMISSION_COLUMNS, reason.alias("reason")).select(
        *emissions.EMISSION_COLUMNS,
        F.when(F.col("reason").isNull(), F.lit("published")).otherwise(F.lit("quarantined")).alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("co2e_mt_million") * X.unit_factor("unit")).alias("co2e_mt_norm"),
    )


VALIDATED_EMISSIONS_PUBLISH_SQL = """
WITH r AS (
  SELECT e.*,
         CASE WHEN e.unit IS NULL THEN 1.0 WHEN trim(e.unit) = 'Mt' THEN 1.0 WHEN trim(e.unit) = 'kt' THEN 0.001
              WHEN trim(e.unit) = 't' THEN 0.000001 END AS factor,
         CASE WHEN e.ticker IS NULL OR e.reporting_year IS NULL OR e.scope IS NULL OR e.co2e_mt_million IS NULL
                THEN 'null_field'
              WHEN e.scope NOT IN (1, 2, 3) THEN 'scope_domain'
              WHEN e.reporting_year < 2015 OR e.reporting_year > 2030 THEN 'year_range'
              WHEN NOT (e.unit IS NULL OR trim(e.unit) IN ('Mt', 'kt', 't')) THEN 'unknown_unit'
              WHEN e.co2e_mt_million < 0 THEN 'negative_amount'
              WHEN e.ticker NOT IN (SELECT ticker FROM company WHERE ticker IS NOT NULL) THEN 'unknown_ticker'
         END AS reason
  FROM scope_emissions e
)
SELECT ticker, reporting_year, scope, co2e_mt_million, source_disclosure, third_party_verified, unit, disclosed_at,
       CASE WHEN reason IS NULL THEN 'published' ELSE 'quarantined' END AS status, reason,
       CASE WHEN reason IS NULL THEN co2e_mt_million * factor END AS co2e_mt_norm
FROM r
"""

PARTITIONED_STORE_ROWS_SQL = "SELECT reporting_year, COUNT(*) AS rows FROM scope_emissions GROUP BY reporting_year"


def publish_validated_emissions(rows: DataFrame, company: DataFrame, root: str) -> str:
    """Classify ``rows`` and commit them in one write, partitioned by status:
    ``status=published`` is the published table, ``status=quarantined`` the
    quarantine with reasons.  Both appear together, only once the write is
    complete."""
    classified = classify_emissions(rows, company)
    return catalog.store_partitioned(classified, root, by="status")


def published(spark: SparkSession, root: str) -> DataFrame:
    """The current published emission rows (reads only the published folder)."""
    return catalog.read_partitioned(spark, root).where(F.col("status") == "published")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The current quarantined emission rows with their reasons."""
    return catalog.read_partitioned(spark, root).where(F.col("status") == "quarantined")


# ---------------------------------------------------------------------------
# Restatements


def apply_disclosure_batch(root: str, batch: DataFrame) -> None:
    """Add a batch of emission disclosures to those under ``root``.

    A batch is reduced to one row per line and appended; :func:`current_table` picks the row that is in force.
    So a batch costs no more than its own rows, and applying it again changes nothing.
    """
    emissions.latest_disclosures(batch).write.mode("append").parquet(root)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current disclosures: of each line the latest of all batches."""
    return emissions.latest_disclosures(spark.read.parquet(root))


def compact_disclosures(spark: SparkSession, root: str, target: str) -> None:
    """Write the current disclosures of ``root`` to the new folder ``target``, without the rows they replaced.

    Later batches go to ``target``; ``root`` stays readable until its readers have moved.
    """
    current_table(spark, root).write.parquet(target)


def add_company_sketches(rows: DataFrame, root: str) -> None:
    """Add the reporting companies of ``rows`` to the yearly summaries under ``root``; other years' folders stay as they are."""
    approx.company_sketches(rows).write.mode("append").partitionBy("reporting_year").parquet(root)


# ---------------------------------------------------------------------------
# Named views

VIEW_NAMES = ("v_scope3_share", "v_latest_composite", "v_top_hotspots")


def register_views(tables: Tables) -> dict[str, DataFrame]:
    """Register the Scope 3 share, latest composite and top hotspot results as
    temporary views that ``spark.sql`` can query."""
    views = {
        "v_scope3_share": emissions.scope3_share(tables.scope_emissions),
        "v_latest_composite": scores.latest_composite(tables.company, tables.pillar_score),
        "v_top_hotspots": risk.top_hotspots(tables.risk_matrix),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_row_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """(view_name, rows) from ``SELECT COUNT(*)`` over each registered view."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS `rows` FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
