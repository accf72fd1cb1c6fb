"""Column functions: stripping, product keys, day-first dates, rounding, clipping, draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dealcraft.functions import (
    clip,
    fix_sector,
    is_valid_amount,
    keyed_choice,
    parse_day_first,
    percent,
    percent_scaled_first,
    product_key,
    round_half_even,
    shifted_day_first,
    strip_unicode,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first()["x"]


def test_strip_removes_unicode_white_space_only_outside(spark):
    assert _one(spark, strip_unicode, "\t\u00a0 Vexo  Basic \u3000\n") == "Vexo  Basic"
    assert _one(spark, strip_unicode, None) is None


def test_product_key_deletes_spaces_but_keeps_inner_tabs(spark):
    assert _one(spark, product_key, " \tVexo  BASIC ") == "vexobasic"
    assert _one(spark, product_key, "Vexo\tBasic") == "vexo\tbasic"
    assert _one(spark, product_key, "\u00a0Vexo Basic\u2003") == "vexobasic"


def test_sector_fix(spark):
    assert _one(spark, fix_sector, " Technolgy\t") == "technology"
    assert _one(spark, fix_sector, "RETAIL") == "retail"


def test_day_first_dates(spark):
    cases = {
        "3/7/2016": dt.date(2016, 7, 3),
        "03/07/2016": dt.date(2016, 7, 3),
        "29/02/2016": dt.date(2016, 2, 29),
        "31/02/2017": None,
        "2016-07-03": None,
        " 03/07/2016": None,
        "n.d.": None,
        "": None,
        " ": None,
        "3/7/16": None,
    }
    for text, expected in cases.items():
        assert _one(spark, parse_day_first, text) == expected, text


def test_shift_moves_2016_to_2024(spark):
    assert _one(spark, shifted_day_first, "01/03/2017") == dt.date(2025, 3, 1)


def test_round_half_even_scales_the_double(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (0.545,), (124.5,), (2.5,)], "v double")
    got = [r["x"] for r in df.select(round_half_even("v", 2).alias("x")).collect()]
    assert got[:3] == [0.12, 0.57, 0.55]
    whole = [r["x"] for r in df.select(round_half_even("v", 0).alias("x")).collect()]
    assert whole[3:] == [124.0, 2.0]


def test_percent_orders_and_zero_denominators(spark):
    df = spark.createDataFrame([(1, 3), (2, 0)], "a long, b long")
    rows = df.select(percent("a", "b").alias("p"), percent_scaled_first("a", "b").alias("q")).collect()
    assert rows[0]["p"] == 33.3 and rows[0]["q"] == 33.3
    assert rows[1]["p"] is None and rows[1]["q"] is None


def test_valid_amount_rejects_nan_null_and_negative(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (float("nan"),), (None,)], "v double")
    assert [r["x"] for r in df.select(is_valid_amount("v").alias("x")).collect()] == [
        True, True, False, False, False,
    ]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-0.5,), (0.3,), (1.5,), (None,)], "v double")
    assert [r["x"] for r in df.select(clip("v", 0.0, 1.0).alias("x")).collect()] == [
        0.0, 0.3, 1.0, None,
    ]


def test_keyed_choice_is_reproducible_and_uniform(spark):
    cities = ("Mumbai", "Ahmedabad", "Vadodara", "Surat")
    df = spark.range(40000).select(keyed_choice(cities, 42, "id").alias("c"))
    counts = {r["c"]: r["count"] for r in df.groupBy("c").count().collect()}
    assert set(counts) == set(cities)
    n = 40000
    se = (n * 0.25 * 0.75) ** 0.5
    assert all(abs(v - n / 4) < 4 * se for v in counts.values())
    again = spark.range(40000).select(keyed_choice(cities, 42, "id").alias("c"))
    assert df.exceptAll(again).count() == 0

