"""The history of disclosures, the trusted master, yearly files and dated streams, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from greenledger import model
from greenledger.operators import approx, disclosures, peers
from greenledger.plans import etl, trusted
from greenledger.sources import  storage
from greenledger.sources import tables as stored_tables
from greenledger.streaming import disclosures as live

EMISSIONS = (
    "ticker string, reporting_year int, scope int, co2e_mt_million double, source_disclosure string, third_party_verified int, "
    "unit string, disclosed_at timestamp"
)


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def line(year: int, amount: float, at: str | None, ticker="A", scope=1, source="s", unit="Mt") -> tuple:
    return (ticker, year, scope, amount, source, 1, unit, day(at) if at else None)


def test_a_late_restatement_changes_only_later_years(spark):
    rows = [line(2018, 10.0, "2019-05-01"), line(2018, 5.0, "2019-06-01", scope=2), line(2018, 12.0, "2023-12-31T23:59:59"), line(2018, 12.0, "2023-12-31T23:59:59")]
    found = disclosures.emissions_as_known(spark.createDataFrame(rows, EMISSIONS)).orderBy("as_of_year").collect()
    assert [(r["as_of_year"], r["lines"], r["co2e"]) for r in found] == [(y, 2, 15.0 if y < 2023 else 17.0) for y in range(2019, 2027)]


def test_a_larger_table_is_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(stored_tables, "ROWS_PER_TASK", 10)
    table = spark.range(1000)
    assert stored_tables.dealt_out(table, table, "id").select(F.spark_partition_id()).distinct().count() > 90


def test_amounts_as_known_sort_each_line_once(spark):
    rows = [line(2020, 1.0, "2021-01-01"), line(2020, 3.0, "2021-06-01"), line(2020, 2.0, "2021-06-01"), line(2020, 9.0, "2030-01-01")]
    found = disclosures.emissions_as_known(spark.createDataFrame(rows, EMISSIONS).repartition(3, "ticker", "reporting_year"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r["as_of_year"], r["lines"], r["co2e"]) for r in found.collect()} == {(y, 1, 3.0) for y in range(2021, 2027)}


def test_bursts_end_after_thirty_days(spark):
    rows = [line(y, 1.0, "2020-01-01") for y in (2015, 2016, 2017)]
    rows += [line(2015, 2.0, "2021-01-01"), line(2016, 3.0, "2021-01-30T23:59:59"), line(2016, 4.0, "2021-03-01T23:59:59"), line(2017, 1.0, "2021-03-02")]
    found = disclosures.restatement_bursts(spark.createDataFrame(rows, EMISSIONS)).orderBy("first_at").collect()
    assert [(r["restatements"], r["lines"], r["replaced_co2e"], r["restated_co2e"]) for r in found] == [(2, 2, 2.0, 5.0), (2, 2, 4.0, 5.0)]


def test_changes_between_versions_respect_repeats_and_nulls(spark):
    a, b, c = line(2020, 1.0, None, source=None), line(2020, 1.0, "2021-01-01"), line(2020, 2.0, "2021-01-01")
    d = line(2021, 1.0, "2022-01-01")
    old, new = spark.createDataFrame([a, a, b, a], EMISSIONS), spark.createDataFrame([a, c, d], EMISSIONS)
    found = {(r["reporting_year"], r["source_disclosure"], r["co2e_mt_million"]): (r["old_copies"], r["new_copies"], r["change"]) for r in disclosures.reload_changes(old, new).collect()}
    assert found == {(2020, None, 1.0): (3, 1, "changed"), (2020, "s", 1.0): (1, 0, "changed"), (2020, "s", 2.0): (0, 1, "changed"), (2021, "s", 1.0): (0, 1, "added")}
    assert disclosures.reload_changes(old, old).count() == 0


@pytest.mark.parametrize(("revenues", "median"), [([1.0, 2.0, 4.0], 500.0), ([1.0, 2.0, 4.0, 8.0], 375.0)])
def test_peer_medians_of_odd_and_even_groups(spark, revenues, median):
    company = spark.createDataFrame([(f"C{k}", " 03254", r) for k, r in enumerate(revenues)] + [("X", None, 1.0), ("Y", "3254", 0.0)], "ticker string, naics_code string, revenue_usd_bn double")
    totals = spark.createDataFrame([(t, 1.0) for t in ("C0", "C1", "C2", "C3", "X", "Y")], "ticker string, total double")
    found = peers.carbon_intensity_peers(company, totals).orderBy("ticker").collect()
    assert {(r["industry"], r["peers"], r["peer_median"]) for r in found} == {("3254", len(revenues), median)}
    assert [r["intensity_rank"] for r in found] == list(range(len(revenues), 0, -1))


def tables(spark, companies, rows) -> dict:
    own = [(t, f"name {t}", None, None, None, 1, None, None, 1) for t in companies]
    scores = [("a ", 2020, 50.0, 50.0, 50.0, 50.0, "s", None), ("A", 2020, 50.0, 50.0, 50.0, 50.0, "s", None), ("A", 2020, 70.0, None, 50.0, None, "s", None)]
    return {
        "company": spark.createDataFrame(own, model.COMPANY),
        "scope_emissions": spark.createDataFrame(rows, EMISSIONS),
        "pillar_score": spark.createDataFrame(scores, model.source_schema("pillar_score")),
        "supplier_audit": spark.createDataFrame([("A", 2020, 90.0, 1, 1, 1)], model.source_schema("supplier_audit")),
    }


def test_trusted_master_repairs_and_quarantines_and_can_run_again(spark, scratch):
    rows = [
        line(2020, 1.0, "2021-01-01", "A"), line(2020, 1.0, "2021-01-01", "a "), line(2020, 3000.0, "2022-01-01", " A", unit="kt"), line(2020, 2.0, None, "A", 2, None),
        line(2020, 4.0, None, "A", 2, None), line(2020, 1.0, "2021-01-01", "b"), line(2020, 1.0, "2021-01-01", "A", 7), line(2020, -1.0, "2021-01-01", "A", 3),
    ]
    source = tables(spark, ["A", "B", "B "], rows)  # "b" fits two companies, so it fits none
    for _ in range(2):
        found = {r["ticker"]: r for r in trusted.build(spark, source, f"{scratch}/trusted").collect()}
        assert set(found) == {"A", "B", "B "} and found["B"]["reporting_year"] is None
        a = found["A"]
        assert (a["scope1"], a["scope2"], a["scope3"], a["total_co2e"]) == (3.0, 6.0, None, None)
        assert (a["pillar_e"], a["pillar_s"], a["composite"], a["supplier_compliance_pct"]) == (60.0, 50.0, 50.0, 90.0)
        bad = spark.read.parquet(storage.current_version(spark, f"{scratch}/trusted/quarantine")).collect()
        assert sorted((r["ticker"], r["reason"]) for r in bad) == [("A", "negative_amount"), ("A", "scope_domain"), ("b", "unknown_ticker")]
        assert len(etl.read_master_csv(spark, f"{scratch}/trusted/master.csv").collect()) == 3


def test_refresh_releases_quarantined_rows_and_reports_changes_once(spark, scratch):
    first = tables(spark, ["A"], [line(2020, 1.0, "2021-01-01"), line(2019, 1.0, "2021-01-01", "Q")])
    second = tables(spark, ["Q"], [line(2020, 5.0, "2022-01-01")])
    trusted.refresh(spark, scratch, first)
    changes = {(r["ticker"], r["change"]) for r in trusted.refresh(spark, scratch, second).collect()}
    assert changes == {("Q", "added"), ("A", "changed")}
    assert trusted.refresh(spark, scratch, second).count() == 0


def test_skipped_years_are_estimated_between_reports_only(spark):
    rows = [("A", 1, 2015, 1.0), ("A", 1, 2018, 4.0), ("A", 1, 2019, 0.0), ("A", 2, 2017, 3.0)]
    found = trusted.filled_emissions(spark.createDataFrame(rows, "ticker string, scope int, reporting_year int, co2e_mt_norm double")).orderBy("scope", "reporting_year").collect()
    assert [(r["reporting_year"], r["co2e"], r["estimated"]) for r in found] == [
        (2015, 1.0, False), (2016, 2.0, True), (2017, 3.0, True), (2018, 4.0, False), (2019, 0.0, False), (2017, 3.0, False),
    ]


def test_span_sketches_merge_within_their_error(spark, scratch):
    rows = spark.range(60_000).selectExpr("concat('T', id % 20000) AS ticker", "cast(2015 + id % 3 * 5 AS int) AS reporting_year")
    etl.add_company_sketches(rows.where("id % 2 = 0"), f"{scratch}/s")
    untouched = os.listdir(f"{scratch}/s/reporting_year=2015")
    etl.add_company_sketches(rows.where("reporting_year > 2015"), f"{scratch}/s")
    assert os.listdir(f"{scratch}/s/reporting_year=2015") == untouched
    found = {(r["from_year"], r["to_year"]): r["companies"] for r in approx.span_companies(spark.read.parquet(f"{scratch}/s")).collect()}
    exact = lambda a, b: rows.where(f"(reporting_year > 2015 or id % 2 = 0) and reporting_year between {a} and {b}").select("ticker").distinct().count()
    assert len(found) == 136 and found[2016, 2019] == 0
    for span in ((2015, 2015), (2015, 2030), (2020, 2025)):
        assert found[span] == pytest.approx(exact(*span), rel=0.05)


def arrivals(spark, folder: str, *batches: list[tuple]):
    for rows in batches:
        spark.createDataFrame(rows, EMISSIONS).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).schema


def test_monthly_stream_counts_late_rows_apart_and_survives_a_restart(spark, scratch):
    schema = arrivals(spark, f"{scratch}/in", [line(2020, 1.0, "2021-01-05"), line(2020, 1.0, "2021-05-02")], [line(2020, 1.0, "2021-01-31"), line(2020, 1.0, "2021-02-01"), line(2020, 1.0, None)])
    start = lambda: live.start_monthly_disclosures(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1).awaitTermination()
    start()
    arrivals(spark, f"{scratch}/in", [line(2020, 1.0, "2021-02-02"), line(2020, 1.0, "2021-05-29")], [line(2020, 1.0, "2021-02-28")])
    start()
    found = {str(r["month"])[:7]: (r["disclosures"], r["late_rows"]) for r in live.monthly_disclosures(spark, f"{scratch}/out").collect()}
    # January had ended exactly 90 days before 2 May; February closes on 30 May.
    assert found == {"2021-01": (1, 1), "2021-02": (3, 0), "2021-05": (2, 0)}
    assert live.late_disclosures(spark, f"{scratch}/out").count() == 1


def test_amount_changes_are_reported_once(spark, scratch):
    schema = arrivals(spark, f"{scratch}/in", [line(2020, 1.0, "2021-01-01"), line(2020, 2.0, "2021-03-01")], [line(2020, 9.0, "2021-02-01"), line(2020, 2.0, "2021-04-01"), line(2020, 3.0, "2021-05-01")])
    start = lambda: live.start_amount_changes(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1).awaitTermination()
    start()
    arrivals(spark, f"{scratch}/in", [line(2020, 3.0, "2021-06-01"), line(2020, 7.0, "2021-05-01"), line(2021, 1.0, "2021-05-01")])
    start()
    start()
    found = live.amount_changes(spark, f"{scratch}/out").orderBy("disclosed_at").collect()
    assert [(r["old_co2e"], r["new_co2e"]) for r in found] == [(1.0, 2.0), (2.0, 3.0)]
