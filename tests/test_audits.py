"""Audits compare whole lines by digests."""

from __future__ import annotations

from dealcraft.operators.quality import repeated_lines
from dealcraft.plans.audits import duplicate_deal_report
from tests.helpers import write_crm_tables


def test_repeated_lines_are_counted_by_digests(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", "", 0.0), ("a", None, -0.0), ("a", None, float("nan"))]
    lines = spark.createDataFrame([*rows, rows[-1], rows[-1]], "x string, y string, z double")
    counted = lines.limit(1).select(repeated_lines(lines, lines.columns).scalar().alias("n"))
    assert counted.first().n == 3  # two more with NaN, and one where 0.0 is written -0.0
    whole = repeated_lines(lines, lines.columns)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_digest_1" in whole


def test_versions_of_a_deal_are_told_apart_by_digests(spark, scratch):
    deal = ("D1", "Ann", None, "Acme", "Won", "01/01/2016", None, 5.0)
    other = ("D1", "Ann", "Acme", None, "Won", "01/01/2016", None, 5.0)
    data = write_crm_tables(spark, scratch, {"sales_pipeline": [deal, deal, other, ("D2", *deal[1:])]})
    report = duplicate_deal_report(spark, data)
    assert [tuple(r) for r in report.collect()] == [("D1", 3, 2, ["Won"])]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Aggregate [" in line and "engage_date" in line for line in plan.splitlines())
