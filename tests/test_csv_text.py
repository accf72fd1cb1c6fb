"""Semicolon text export and import keep every value."""

from __future__ import annotations

import os

from dealcraft.sources.csv_text import LINES_PER_FILE, read_semicolon_csv, write_semicolon_csv
from dealcraft.sources.tables import CRM_SCHEMAS


def test_round_trip_keeps_awkward_values(spark, scratch):
    schema = CRM_SCHEMAS["sales_pipeline"]
    # Made-up lines with separators, quotes, line breaks, padding and null tokens.
    rows = [
        ("a;b", 'say "hi"', "line1\nline2", " pad ", "\tWon ", " ", "", 182.0),
        ("NA", "N/A", "null", "NaN", "Lost", "01/02/2016", None, float("nan")),
        ("x", None, "Vexo  Basic", "Acme", "Won", "3/7/2016", "31/02/2017", 1.0e7),
    ]
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/csv"
    write_semicolon_csv(df, path)
    back = {r["close_date"] if r["opportunity_id"] != "a;b" else "first": r
            for r in read_semicolon_csv(spark, path, schema).collect()}
    first = back["first"]
    assert (first["sales_agent"], first["product"], first["account"]) == (
        'say "hi"', "line1\nline2", " pad ",
    )
    assert first["deal_stage"] == "\tWon " and first["engage_date"] == " "
    assert first["close_date"] is None
    second = [r for r in back.values() if r["deal_stage"] == "Lost"][0]
    assert second["opportunity_id"] is None and second["sales_agent"] is None
    assert second["product"] is None and second["account"] is None
    assert second["close_value"] is None
    third = back["31/02/2017"]
    assert third["close_value"] == 1.0e7 and third["product"] == "Vexo  Basic"


def test_columns_bind_by_header_name(spark, scratch):
    schema = CRM_SCHEMAS["sales_pipeline"]
    shuffled = spark.createDataFrame(
        [(5.0, "Won", "id1")], "close_value double, deal_stage string, opportunity_id string"
    )
    write_semicolon_csv(shuffled, f"{scratch}/csv")
    row = read_semicolon_csv(spark, f"{scratch}/csv", schema).first()
    assert (row["opportunity_id"], row["deal_stage"], row["close_value"]) == ("id1", "Won", 5.0)


def test_bi_csv_reads_back_typed_or_inferred(spark, scratch):
    from dealcraft.sources.outputs import read_csv_table, write_csv_table

    # Made-up rows; the name holds a comma, a quote and a line break.
    df = spark.createDataFrame(
        [('Agent, "A"\nEast', 3, 1.5), ("B", None, None)], "name string, deals long, rate double"
    )
    write_csv_table(df, f"{scratch}/mart", single_file=True)
    typed = read_csv_table(spark, f"{scratch}/mart", df.schema)
    assert sorted(typed.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])
    inferred = read_csv_table(spark, f"{scratch}/mart")
    assert dict(inferred.dtypes)["rate"] == "double" and inferred.count() == 2


def test_long_tables_become_several_files(spark, scratch):
    path = f"{scratch}/lines"
    write_semicolon_csv(spark.range(0, LINES_PER_FILE + 1, 1, 1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 2
    assert spark.read.option("header", True).csv(path).distinct().count() == LINES_PER_FILE + 1


def test_compressed_text_reads_the_same(spark, scratch):
    lines = spark.createDataFrame([("D;1", 'say "hi"\nthere', 1.5), ("D2", None, None)], "a string, b string, c double")
    write_semicolon_csv(lines, f"{scratch}/plain")
    write_semicolon_csv(lines, f"{scratch}/packed", "gzip")
    assert all(f.endswith(".gz") for f in os.listdir(f"{scratch}/packed") if f.startswith("part-"))
    read = [read_semicolon_csv(spark, f"{scratch}/{x}", lines.schema).collect() for x in ("plain", "packed")]
    assert sorted(read[0], key=str) == sorted(read[1], key=str) and len(read[0]) == 2
