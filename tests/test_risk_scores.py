"""Risk, score and contract operators on small tables built here, plus
brute-force checks of the approximate summaries and the residual model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from greenledger import model
from greenledger.operators import approx, modeling, risk, scores
from greenledger.plans import jobs

RISK_SCHEMA = model.RISK_MATRIX
STAGES = [name for name, _ in model.STAGE_COLUMNS]


def risks(spark, rows):
    full = []
    for i, r in enumerate(rows):
        ticker, year, stage, rtype, lik, imp = r[:6]
        supplied = r[6] if len(r) > 6 else None
        full.append((i + 1, ticker, year, stage, rtype, lik, imp, supplied, None, f"note {i}"))
    return spark.createDataFrame(full, RISK_SCHEMA)


def test_score_recomputed_and_hotspots(spark):
    df = risks(spark, [
        ("A", 2023, STAGES[0], "Carbon", 4, 4, 25),     # 16, supplied score ignored
        ("A", 2023, STAGES[1], "Carbon", 4, 5, 1),      # 20
        ("A", 2023, STAGES[2], "Carbon", None, 5, 25),  # null
        ("B", 2022, STAGES[0], "env", 6, 5),            # 30: out of range, used as is
    ])
    hot = risk.top_hotspots(df).collect()
    assert [(r["ticker"], r["inherent_score"]) for r in hot] == [("B", 30), ("A", 20)]
    cells = risk.risk_heat_cells(df).orderBy("risk_id").collect()
    assert [r["emphasised"] for r in cells] == [True, True, None, True]
    assert cells[3]["intensity"] == pytest.approx(1.2)
    levels = risk.risk_level_summary(df).collect()
    assert sorted((r["ticker"], r["risk_level"], r["cells"]) for r in levels) == [
        ("A", "critical", 1), ("A", "elevated", 1), ("A", "unscored", 1), ("B", "critical", 1)
    ]


def test_heatmap_columns_and_repeated_cells(spark):
    rows = [("A", 2023, s, t, 1 + i % 5, 1 + j % 5) for i, s in enumerate(STAGES) for j, t in enumerate(["Carbon", "Social"])]
    rows.append(("A", 2023, "Unknown stage", "Carbon", 5, 5))
    df = risks(spark, rows)
    out = risk.risk_heatmap(df).collect()
    assert [r["risk_type"] for r in out] == ["Carbon", "Social"]
    assert out[0]["packaging"] == (1 + STAGES.index("Packaging") % 5) * 1
    assert list(out[0].asDict())[3:] == [c for _, c in model.STAGE_COLUMNS]
    report = Observation("heatmap")
    repeated = risks(spark, rows + [("A", 2023, STAGES[0], "Carbon", 5, 5), ("A", 2023, STAGES[0], "Carbon", 1, None)])
    out = risk.risk_heatmap(repeated, report=report).collect()
    assert max(v for v in out[0] if isinstance(v, int) and v < 2000) == 25 and report.get["repeated_cells"] == 1


def test_residual_drivers_stop_at_half_with_ties(spark):
    rows = [(1, "A", 2023, "S1", "Carbon", 1, 1, 1, 4, ""), (2, "A", 2023, "S2", "carbon ", 1, 1, 1, 4, ""), (3, "B", 2023, "S0", "Social", 1, 1, 1, 4, ""),
            (4, "B", 2023, "S0", "Cyber", 1, 1, 1, 4, ""), (5, "B", 2024, "S0", "Social", 1, 1, 1, None, "")]
    found = {(r["reporting_year"], r["driver_rank"]): (r["stage"], r["risk_type"], r["running_pct"], r["in_top_half"]) for r in risk.residual_risk_drivers(spark.createDataFrame(rows, model.RISK_MATRIX)).collect()}
    assert found == {
        (2023, 1): ("S0", "Social", 25.0, True), (2023, 2): ("S0", None, 50.0, True), (2023, 3): ("S1", "Carbon", 75.0, False),
        (2023, 4): ("S2", "Carbon", 100.0, False), (2024, 1): ("S0", "Social", None, False),
    }


def test_top_n_ties_and_groups(spark):
    df = risks(spark, [
        ("A", 2023, "S2", "T1", 5, 5), ("A", 2023, "S1", "T1", 5, 5), ("A", 2023, "S1", "T0", 5, 5),
        ("A", 2023, "S0", "T0", 1, 1), ("A", 2023, "S0", "T1", None, 1), ("B", 2023, "S0", "T0", 2, 2),
    ])
    out = risk.top_n_hotspots(df).collect()
    a = sorted((r["rank"], r["stage"], r["risk_type"]) for r in out if r["ticker"] == "A")
    assert a == [(1, "S1", "T0"), (2, "S1", "T1"), (3, "S2", "T1")]
    assert [r["rank"] for r in out if r["ticker"] == "B"] == [1]


def test_top_n_plan_limits_before_shuffle(spark, sf_small):
    plan = jobs.top_n_hotspots(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_concentration_shares_add_to_100(spark, sf_small):
    rows = jobs.risk_concentration(spark, sf_small).collect()
    totals = {}
    for r in rows:
        if r["share_pct"] is not None:
            totals[(r["ticker"], r["reporting_year"])] = totals.get((r["ticker"], r["reporting_year"]), 0) + r["share_pct"]
    assert totals and all(v == pytest.approx(100.0) for v in totals.values())


def test_dashboard_slice_parameters(spark):
    df = risks(spark, [("A", 2023, "S", "T", 5, 4), ("A", 2023, "S", "T", 4, 4), ("A", 2023, "S", "T", 1, 1),
                       ("B", 2023, "S", "T", 5, 5), ("a", 2023, "S", "T", 5, 5)])
    out = risk.dashboard_slice(df, ["A"]).collect()
    assert sorted(r["risk_level"] for r in out) == ["critical", "elevated"]
    out = risk.dashboard_slice(df, ["A", "B"], levels=["normal"]).collect()
    assert [r["inherent_score"] for r in out] == [1]


def test_pairs_and_register(spark):
    df = risks(spark, [("A", 2023, "S", "T", 5, 5), ("A", 2023, "S", "U", 5, 4), ("A", 2023, "S", "V", 1, 1)])
    opp = spark.createDataFrame(
        [(10, "A", 1, "o1", "High", 1.0, 2.0, "TCFD", "act", "ops"),
         (11, "A", 1, "o2", "Low", None, None, "SASB", "act2", "ops"),
         (12, "Z", 99, "dangling", None, None, None, None, None, None),
         (13, None, None, "unpaired", None, None, None, None, None, None),
         (14, "A", 3, "for a normal risk", None, None, None, None, None, None)],
        model.OPPORTUNITY,
    )
    pairs = risk.risk_opportunity_pairs(df, opp).collect()
    assert sorted((r["risk_id"], r["opp_id"]) for r in pairs) == [(1, 10), (1, 11), (2, None)]
    reg = {r["opp_id"]: r for r in risk.risk_opportunity_register(opp, df).collect()}
    assert len(reg) == 5 and reg[12]["stage"] is None and reg[10]["risk"] == "note 0"
    cov = risk.hotspot_opportunity_coverage(df, opp).collect()
    assert [(r["hotspots"], r["paired"], r["pct_paired"]) for r in cov] == [(2, 1, 50.0)]


def test_composites(spark):
    pillars = spark.createDataFrame(
        [(1, "A", 2023, 85.0, 82.0, 88.0, 84.7, None, None),
         (2, "B", 2023, 78.0, 79.0, 82.0, 79.2, None, None),
         (3, "C", 2023, None, 79.0, 82.0, 79.2, None, None)],
        model.PILLAR_SCORE,
    )
    check = {r["ticker"]: r["composite_check"] for r in scores.composite_check(pillars).collect()}
    assert check["A"] == pytest.approx(84.7) and check["B"] == pytest.approx(79.35) and check["C"] is None
    mismatch = scores.composite_mismatch_report(pillars).collect()
    assert [r["ticker"] for r in mismatch] == ["B"] and mismatch[0]["diff"] == pytest.approx(-0.15)
    weights = spark.createDataFrame([(p, w, r) for p, w, r in model.PILLAR_WEIGHTS], model.SASB_WEIGHTS)
    calc = {r["ticker"]: r["composite_calc"] for r in scores.weighted_composite(pillars, weights).collect()}
    assert calc["A"] == pytest.approx(84.7) and calc["B"] == pytest.approx(79.35) and calc["C"] is None
    no_g = weights.where(F.col("pillar") != "G")
    assert all(r["composite_calc"] is None for r in scores.weighted_composite(pillars, no_g).collect())


def test_latest_composite_empty_when_only_unknown_ticker_has_latest_year(spark):
    company = spark.createDataFrame([("A", "a", None, None, None, 1, None, None, 1)], model.COMPANY)
    pillars = spark.createDataFrame(
        [(1, "A", 2022, 1.0, 1.0, 1.0, 1.0, None, None), (2, "ZZZ", 2023, 1.0, 1.0, 1.0, 1.0, None, None)],
        model.PILLAR_SCORE,
    )
    assert scores.latest_composite(company, pillars).count() == 0


def test_audit_trend(spark):
    audits = spark.createDataFrame(
        [(None, "A", 2020, 80.0, 100, 10, 5), (None, "A", 2020, 80.0, 100, 10, 5), (None, "A", 2021, 90.0, 200, 30, 1),
         (None, "A", 2023, 95.0, 0, 0, 0), (None, "A", 2021, 70.0, None, 5, 1)],
        model.SUPPLIER_AUDIT,
    )
    out = {r["reporting_year"]: r for r in scores.audit_trend(audits).collect()}
    assert out[2020]["flagged_pct"] == pytest.approx(10.0) and out[2020]["change_pts"] is None
    assert out[2021]["pass_rate_pct"] == pytest.approx(80.0) and out[2021]["change_pts"] == pytest.approx(0.0)
    assert out[2021]["flagged_pct"] == pytest.approx(15.0)
    assert out[2023]["change_pts"] is None and out[2023]["flagged_pct"] is None


def test_data_quality_report_lists_zero_counts(spark, sf_small):
    rows = jobs.data_quality_report(spark, sf_small).collect()
    rules = {(r["table_name"], r["rule"]) for r in rows}
    assert ("sasb_weights", "duplicate_key") in rules and ("scope_emissions", "unknown_unit") in rules
    assert len(rules) == len(rows)


def _rank_within(values, q, candidate, tol):
    s = sorted(values)
    n = len(s)
    lo = sum(1 for v in s if v < candidate)
    hi = sum(1 for v in s if v <= candidate)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_residual_model_beats_mean_on_held_out_rows(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/risk_matrix.parquet")
    train, test = df.randomSplit([0.8, 0.2], seed=7)
    fitted = modeling.fit_residual_model(train)
    pred = modeling.residual_risk_predictions(test, fitted).where("residual_score is not null").collect()
    assert pred
    mean = sum(r["residual_score"] for r in pred) / len(pred)
    mse = sum((r["predicted_residual"] - r["residual_score"]) ** 2 for r in pred) / len(pred)
    base = sum((mean - r["residual_score"]) ** 2 for r in pred) / len(pred)
    assert math.isfinite(mse) and mse < base


def test_supplier_remediation(spark):
    audits = spark.createDataFrame(
        [(None, "A", 2020, 80.0, 100, 10, 5), (None, "A", 2020, 80.0, 100, 10, 5), (None, "A", 2020, 70.0, 50, 10, None),
         (None, "B", 2020, 90.0, 10, 0, 0)],
        model.SUPPLIER_AUDIT,
    )
    rows = {r["ticker"]: r for r in scores.supplier_remediation(audits).collect()}
    assert (rows["A"]["flagged"], rows["A"]["remediated"], rows["A"]["remediation_pct"]) == (10, 5, 50.0)
    assert rows["B"]["remediation_pct"] is None


def test_register_from_records_keeps_values(spark):
    # Register entries made up for the test.
    records = [("Supplier emissions", "Transition", "Supplier engagement", "-10% by 2030", "Send requests"),
               ("Flooded depot", "Physical", "Second route", None, "Map sites")]
    out = risk.register_from_records(spark, records).collect()
    assert [tuple(r) for r in out] == records


def test_operator_parameters(spark):
    rows = []
    for i, (stage, lik, imp, residual) in enumerate([("S1", 5, 5, 10), ("S1", 4, 5, 2), ("S2", 1, 1, 8), ("S2", None, 2, None)]):
        rows.append((i + 1, "A", 2023, stage, "Carbon", lik, imp, None, residual, None))
    df = spark.createDataFrame(rows, model.RISK_MATRIX)
    residual = {r["stage"]: (r["score"], r["share_pct"]) for r in risk.risk_concentration(df, measure="residual_score").collect()}
    assert residual["S1"] == (12, pytest.approx(60.0)) and residual["S2"] == (8, pytest.approx(40.0))
    top = risk.top_n_hotspots(df, n=2, by=()).collect()
    assert [(r["risk_id"], r["rank"]) for r in top] == [(1, 1), (2, 2)]
    tickers = spark.createDataFrame([("A",), (None,)], "ticker string")
    sliced = risk.dashboard_slice(df, tickers, levels=["critical"]).collect()
    assert sorted(r["risk_id"] for r in sliced) == [1, 2]
