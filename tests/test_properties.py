"""Properties of the queries whose exact output is open: approximations stay within their
stated error, splits and quarantines partition their input, draws are reproducible."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dealcraft.plans import audits, classify, deal_lines, reports
from dealcraft.plans.master import IMPUTED_COLUMNS, joined_deals
from dealcraft.plans.marts import load_master
from dealcraft.sources.tables import load_crm_tables

DATASETS = ["sf0.001", "odd"]


def _rank_bounds(values, x):
    """Ranks (1-based) that value ``x`` occupies among sorted ``values``."""
    lo = sum(1 for v in values if v < x) + 1
    hi = sum(1 for v in values if v <= x)
    return lo, hi


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_medians_within_rank_error(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {r["column_name"]: r for r in reports.approx_column_medians(spark, folder).collect()}
    deals = joined_deals(load_crm_tables(spark, folder))
    for c in IMPUTED_COLUMNS:
        values = sorted(r[0] for r in deals.select(F.col(c).cast("double")).dropna().collect())
        n = len(values)
        assert got[c]["non_null"] == n
        if n == 0:
            assert got[c]["approx_median"] is None
            continue
        lo, hi = _rank_bounds(values, got[c]["approx_median"])
        assert lo <= n / 2 + 0.01 * n + 1 and hi >= n / 2 - 0.01 * n, c


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_quartiles_within_rank_error(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    master = load_master(spark, folder)
    won = master.where("is_won = 1 AND product IS NOT NULL").groupBy("product").agg(
        F.sort_array(F.collect_list("close_value")).alias("v")
    )
    exact = {r["product"]: r["v"] for r in won.collect()}
    for r in reports.approx_deal_value_quantiles(spark, folder).collect():
        values = exact[r["product"]]
        n = len(values)
        assert r["won_deals"] == n
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, x in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo, hi = _rank_bounds(values, x)
            slack = max(1.0, 0.01 * n)
            assert lo <= q * n + slack + 1 and hi >= q * n - slack, (r["product"], q)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_accounts(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    master = load_master(spark, folder).where("close_yearmonth IS NOT NULL")
    exact = {
        r["close_yearmonth"]: (r["deals"], r["accounts"])
        for r in master.groupBy("close_yearmonth").agg(
            F.count(F.lit(1)).alias("deals"), F.count_distinct("account").alias("accounts")
        ).collect()
    }
    got = reports.approx_distinct_accounts_by_month(spark, folder).collect()
    assert {r["close_yearmonth"] for r in got} == set(exact)
    close = 0
    for r in got:
        deals, accounts = exact[r["close_yearmonth"]]
        assert r["deals"] == deals
        close += abs(r["approx_accounts"] - accounts) <= 0.05 * accounts
    assert close >= 0.95 * len(got)


@pytest.mark.parametrize("dataset", DATASETS)
def test_quarantine_partitions_the_lines(spark, data_root, dataset, scratch):
    folder = f"{data_root}/{dataset}"
    tables = load_crm_tables(spark, folder)
    valid_path, bad_path = audits.write_quarantine(spark, tables, scratch)
    valid, bad = spark.read.parquet(valid_path), spark.read.parquet(bad_path)
    lines = tables.raw("sales_pipeline")
    assert valid.count() + bad.count() == lines.count()
    assert valid.unionByName(bad.drop("reasons")).exceptAll(lines).count() == 0
    assert bad.where(F.size("reasons") == 0).count() == 0
    report = {r["check_name"]: r["failing_lines"]
              for r in audits.deal_quality_report(spark, folder).collect()}
    exploded = bad.select(F.explode("reasons").alias("c")).groupBy("c").count().collect()
    for r in exploded:
        assert report[r["c"]] == r["count"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_leak_free_rates_cover_training_rows(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    rates = classify.agent_win_rate_leak_free(spark, folder)
    split = classify.split_rows(classify._master_rows(spark, folder))
    train_with_agent = split.where("split = 'train' AND sales_agent IS NOT NULL").count()
    assert rates.agg(F.sum("train_deals")).first()[0] == train_with_agent
    assert rates.where("win_rate < 0 OR win_rate > 1").count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_split_sizes_and_rerun(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    first = classify.win_stratified_split(spark, folder)
    n = first.count()
    assert first.where("split = 'test'").count() == math.ceil(round(0.2 * n, 9))
    again = classify.win_stratified_split(spark, folder)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_city_draws_are_reproducible_and_cover_every_line(spark, data_root):
    folder = f"{data_root}/odd"
    a = deal_lines.account_office_city(spark, folder)
    b = deal_lines.account_office_city(spark, folder)
    assert a.count() == load_crm_tables(spark, folder).accounts.count()
    assert a.exceptAll(b).count() == 0
    assert {r[0] for r in a.select("office_location").distinct().collect()} <= {
        "Mumbai", "Ahmedabad", "Vadodara", "Surat",
    }


def test_parent_rollup_keeps_every_account(spark, data_root):
    folder = f"{data_root}/odd"
    tops = reports.parent_company_revenue(spark, folder)
    accounts = load_crm_tables(spark, folder).accounts.select("account").distinct().count()
    assert tops.agg(F.sum("member_accounts")).first()[0] == accounts
