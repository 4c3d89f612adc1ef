"""Sources, sinks, the catalog, the batch job and the streaming jobs, on rows
built here and on the stored test tables."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import types as T

from greenledger import model
from greenledger.plans import etl, jobs
from greenledger.sources import  storage
from greenledger.sources.tables import Tables, read_table
from greenledger.streaming import risk as SR

from .compare import assert_rows_equal

SIX = ["ticker", "reporting_year", "scope", "co2e_mt_million", "source_disclosure", "third_party_verified"]


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def tricky_emissions(spark):
    return spark.createDataFrame(
        [
            ("A", 2020, 1, 1.5, 'Report, "2020" edition', 1),
            ("A", 2020, 1, 1.5, 'Report, "2020" edition', 1),
            (" B ", 2021, 3, 1.0e-7, "", None),
            ("Ç", None, None, None, None, 0),
            ("D", 2022, 2, 12345678.9, "  padded  ", 1),
        ],
        ", ".join(f"{c} {t}" for c, t in zip(SIX, ["string", "int", "int", "double", "string", "int"])),
    )


def test_uncommitted_version_is_invisible(spark, scratch):
    root = f"{scratch}/t"
    storage.commit_version(spark, root, spark.range(3))
    assert storage.commit_version(spark, root, spark.range(5), accept=lambda: False) is None
    assert spark.read.parquet(storage.current_version(spark, root)).count() == 3


def test_master_export_round_trip(spark, sf_small, scratch):
    t = Tables(spark, sf_small)
    wide = jobs.esg_master(spark, sf_small)
    path = f"{scratch}/deep/export/master.csv"
    etl.export_master_csv(wide.limit(3), path)
    _, written = etl.export_master_csv(wide, path)
    assert written == wide.count() and [f for f in os.listdir(f"{scratch}/deep/export") if not f.startswith(".")] == ["master.csv"]
    back = etl.read_master_csv(spark, path)
    assert back.columns == wide.columns
    assert_rows_equal(back.collect(), wide.collect(), ordered=True)
    with open(path, encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == ",".join(wide.columns) and lines.count(lines[0]) == 1
    assert t.company is not None


def test_publish_quarantines_with_first_reason(spark, scratch):
    company = spark.createDataFrame([("A", "a", None, None, None, 1, None, None, 1)], model.COMPANY)
    rows = spark.createDataFrame(
        [("A", 2020, 1, 5.0, "s", 1, "kt", None), ("A", 2020, 9, -1.0, "s", 1, "lbs", None),
         ("A", 2040, 1, 1.0, "s", 1, "lbs", None), ("A", 2020, 1, 1.0, "s", 1, "lbs", None),
         ("A", 2020, 1, -1.0, "s", 1, None, None), ("Q", 2020, 1, 1.0, "s", 1, None, None),
         (None, 2020, 1, 1.0, "s", 1, None, None)],
        "ticker string, reporting_year int, scope int, co2e_mt_million double, source_disclosure string, "
        "third_party_verified int, unit string, disclosed_at timestamp",
    )
    root = f"{scratch}/pub"
    etl.publish_validated_emissions(rows, company, root)
    reasons = [r["reason"] for r in etl.quarantined(spark, root).orderBy("co2e_mt_million", "reporting_year").collect()]
    assert sorted(reasons, key=str) == sorted(
        ["scope_domain", "year_range", "unknown_unit", "negative_amount", "unknown_ticker", "null_field"], key=str)
    pub = etl.published(spark, root).collect()
    assert len(pub) == 1 and pub[0]["co2e_mt_norm"] == pytest.approx(0.005)


def test_named_views(spark, sf_small):
    counts = {r["view_name"]: r["rows"] for r in jobs.named_views(spark, sf_small).collect()}
    assert counts["v_scope3_share"] == jobs.scope3_share(spark, sf_small).count()
    assert spark.sql("SELECT COUNT(*) FROM v_top_hotspots WHERE inherent_score < 18").collect()[0][0] == 0


def _split(spark, df, folder, parts=4):
    df.repartition(parts).write.parquet(folder)
    return folder


def test_restatement_batches_can_be_applied_again(spark, scratch):
    schema = ("ticker string, reporting_year int, scope int, co2e_mt_million double, source_disclosure string, "
              "third_party_verified int, unit string, disclosed_at timestamp")
    first = spark.createDataFrame([("A", 2020, 1, 1.0, "s", 1, "Mt", None), ("A", 2021, 1, 2.0, "s", 1, "Mt", None),
                                   ("A", None, 1, 9.0, "s", 1, "Mt", None)], schema)
    root = f"{scratch}/current"
    etl.apply_disclosure_batch(root, first)
    second = spark.createDataFrame([("A", 2021, 1, 5.0, "s", 1, "Mt", None)], schema)
    etl.apply_disclosure_batch(root, second)
    etl.apply_disclosure_batch(root, second)
    etl.compact_disclosures(spark, root, f"{scratch}/compacted")
    for folder in (root, f"{scratch}/compacted"):
        rows = {r["reporting_year"]: r["co2e_mt_million"] for r in etl.current_table(spark, folder).collect()}
        assert rows == {2020: 1.0, 2021: 5.0, None: 9.0}
    assert spark.read.parquet(f"{scratch}/compacted").count() == 3


def test_continuous_alert_stream_can_be_stopped(spark, sf_small, scratch):
    rk = read_table(spark, sf_small, "risk_matrix")
    rin = _split(spark, rk, f"{scratch}/rin")
    query = SR.start_hotspot_alerts(spark, rin, rk.schema, f"{scratch}/alerts", f"{scratch}/ckpt",
                                    trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{scratch}/alerts").count() == SR.alerts(rk).count()
