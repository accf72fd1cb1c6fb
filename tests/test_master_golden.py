"""The master and BI tables on a handful of deals worked out by hand.

The deals exercise half-even rounding of 124.5, a missing account, a negative duration, an
impossible date, a deal without a team and without a close date, and the order of
discount and gap filling. Names are invented for the test.
"""

from __future__ import annotations

import pytest

from dealcraft.plans.marts import (
    build_agent_leaderboard,
    build_deal_detail,
    build_monthly_revenue,
    build_product_leaderboard,
)
from dealcraft.plans.master import build_master
from dealcraft.plans.reports import build_headline_kpis
from dealcraft.sources.tables import load_crm_tables
from tests.helpers import rows_of, write_crm_tables

PIPELINE = [
    ("deal1", "Agent A", "GTX Pro", "Acme", "Won", "20/10/2016", "01/03/2017", 900.0),
    ("deal2", "Agent A", "GTXPro", None, "Lost", "25/10/2016", "11/03/2017", 0.0),
    ("deal3", "Agent B", " mg special ", "Beta", "Won", "10/04/2017", "05/04/2017", 60.0),
    ("deal4", "Agent B", "New Thing", "Beta", "Won", "31/02/2017", "20/04/2017", 500.0),
    ("deal5", "Agent C", "GTX Pro", "Acme", "Won", "01/05/2017", None, 800.0),
    ("deal6", "Agent A", "GTX Pro", "Acme", "Engaging", "01/06/2017", None, None),
    ("deal7", "Agent A", "GTX Pro", "Acme", "Won", "01/06/2017", "10/06/2017", -5.0),
    ("deal8", "Agent B", "GTX Pro", "Acme", "Lost", "01/06/2017", "10/06/2017", None),
    ("deal9", "Agent B", "GTX Pro", "Acme", "won", "01/06/2017", "10/06/2017", 700.0),
]
TEAMS = [("Agent A", "Manager M", "East"), ("Agent B", "Manager N", "West")]
PRODUCTS = [("GTX Pro", "GTX", 1000.0), ("MG Special", "MG", 50.0)]
ACCOUNTS = [
    ("Acme", " Technolgy ", 1990, 1.5, 100.0, "X", None),
    ("Beta", "Retail", 2001, 20.0, 301.0, "Y", "Acme"),
]


@pytest.fixture(scope="module")
def golden_master(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_crm_tables(
        spark,
        folder,
        {"sales_pipeline": PIPELINE, "sales_teams": TEAMS, "products": PRODUCTS, "accounts": ACCOUNTS},
    )
    return build_master(load_crm_tables(spark, folder)).cache()


def test_master_rows(golden_master):
    cols = [
        "opportunity_id", "product", "close_yearmonth", "deal_duration_days", "close_value",
        "sales_price", "revenue", "employees", "discount_rate", "agent_win_rate",
    ]
    assert rows_of(golden_master.select(*cols)) == rows_of_literal(
        [
            ("deal1", "gtxpro", "2025-03", 132.0, 74700.0, 83000.0, 124.0, 100.0, 0.1, 0.5),
            ("deal2", "gtxpro", "2025-03", 137.0, 0.0, 83000.0, 892.0, 200.5, 1.0, 0.5),
            ("deal3", "mgspecial", "2025-04", 134.5, 4980.0, 4150.0, 1660.0, 301.0, 0.0, 1.0),
            ("deal4", "newthing", "2025-04", 134.5, 41500.0, 83000.0, 1660.0, 301.0, 0.0, 1.0),
            ("deal5", "gtxpro", None, 134.5, 66400.0, 83000.0, 124.0, 100.0, 0.2, 1.0),
        ]
    )


def rows_of_literal(rows):
    from tests.helpers import canon

    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def test_master_fills_account_and_fixes_sector(golden_master):
    got = {r["opportunity_id"]: r for r in golden_master.collect()}
    assert got["deal2"]["account"] == "Unknown"
    assert got["deal1"]["sector"] == "technology"
    assert got["deal5"]["regional_office"] is None
    assert got["deal2"]["office_location"] is None
    assert {r["office_location"] for k, r in got.items() if k != "deal2"} <= {
        "Mumbai", "Ahmedabad", "Vadodara", "Surat",
    }


def test_marts(golden_master):
    monthly = build_monthly_revenue(golden_master).drop("gbt_forecast")
    assert rows_of(monthly) == rows_of_literal(
        [("2025-03", 74700.0, 1, 74700.0), ("2025-04", 46480.0, 2, 23240.0)]
    )
    agents = build_agent_leaderboard(golden_master)
    assert [r["sales_agent"] for r in agents.collect()] == ["Agent A", "Agent B"]
    assert rows_of(agents) == rows_of_literal(
        [
            ("Agent A", "East", "Manager M", 2, 1, 74700.0, 37350.0, 50.0),
            ("Agent B", "West", "Manager N", 2, 2, 46480.0, 23240.0, 100.0),
        ]
    )
    products = build_product_leaderboard(golden_master)
    assert rows_of(products) == rows_of_literal(
        [
            ("gtxpro", "GTX", 3, 2, 141100.0, 83000.0, 66.7),
            ("mgspecial", "MG", 1, 1, 4980.0, 4150.0, 100.0),
        ]
    )
    kpis = build_headline_kpis(golden_master).first()
    assert tuple(kpis) == (5, 4, 1, 80.0, 187580.0)
    detail = {r["opportunity_id"]: r for r in build_deal_detail(golden_master).collect()}
    assert detail["deal1"]["discount_rate"] == 10.0
    assert detail["deal1"]["agent_win_rate"] == 50.0


def test_deals_without_a_product_match_catalog_lines_without_one(spark, scratch):
    deals = [("deal1", "Agent A", None, "Acme", "Won", "20/10/2016", "01/03/2017", 30.0)]
    catalog = [*PRODUCTS, (None, "Other", 40.0)]
    write_crm_tables(spark, scratch, {"sales_pipeline": deals, "sales_teams": TEAMS, "products": catalog})
    row = build_master(load_crm_tables(spark, scratch)).first()
    assert (row["product"], row["series"], row["sales_price"], row["discount_rate"]) == (None, "Other", 3320.0, 0.25)


def test_missing_required_column_fails(spark, scratch):
    write_crm_tables(spark, scratch, {})
    spark.createDataFrame([("x",)], "opportunity_id string").write.mode("overwrite").parquet(
        f"{scratch}/sales_pipeline.parquet"
    )
    with pytest.raises(ValueError, match="sales_agent"):
        load_crm_tables(spark, scratch)
