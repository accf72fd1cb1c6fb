"""Correcting misspelt names, against a plain comparison of all names."""

from __future__ import annotations

import numpy as np

from dealcraft.functions import product_key
from dealcraft.plans.names import correct_deal_names, corrections
from tests.helpers import write_crm_tables


def edits(a: str, b: str) -> int:
    """Insertions, deletions, replacements and swaps of neighbours between two texts."""
    table = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = min(table[i - 1][j] + 1, table[i][j - 1] + 1, table[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                table[i][j] = min(table[i][j], table[i - 2][j - 2] + 1)
    return table[-1][-1]


def test_corrections_match_a_comparison_of_all_names(spark):
    rng = np.random.default_rng(6)
    made_up = ["".join(rng.choice(list("abé "), rng.integers(0, 6))) for _ in range(300)]
    unknown, known = made_up[:150], made_up[150:200]
    key = lambda name: name.strip().replace(" ", "")
    want = {}
    for name in set(unknown):
        near = [(edits(key(name), key(other)), other) for other in set(known)]
        least = min(near)[0]
        nearest = [other for n, other in near if n == least]
        if least <= 1 and len(nearest) == 1:
            want[name] = nearest[0]
    listed = spark.createDataFrame([(n,) for n in set(known)], "listed string").withColumn("listed_key", product_key("listed"))
    got = corrections(spark.createDataFrame([(n,) for n in [*unknown, None]], "name string"), listed)
    assert {r.name: r.listed for r in got.collect()} == want and len(want) > 10


def test_only_clear_cases_are_corrected(spark, scratch):
    deal = lambda agent, product, account: ("d", agent, product, account, "Won", None, None, 1.0)
    deals = [
        deal("Ann Lee ", "GTX Por", "Acme"),
        deal("Ann Lee", "gtxpro", "Bcme"),
        deal(None, "other", None),
    ]
    write_crm_tables(
        spark,
        scratch,
        {
            "sales_pipeline": deals,
            "sales_teams": [("Ann Lee", "M", "East"), ("Ann Lee", "N", "East")],
            "products": [("GTX Pro", "GTX", 1.0)],
            "accounts": [(name, None, None, None, None, None, None) for name in ("Acme", "Dcme")],
        },
    )
    got = sorted((tuple(r)[1:4], r.corrected) for r in correct_deal_names(spark, scratch).fillna("-").collect())
    assert got == [
        (("-", "other", "-"), []),
        (("Ann Lee", "GTX Pro", "Acme"), ["product", "sales_agent"]),
        (("Ann Lee", "gtxpro", "Bcme"), []),
    ]


def test_lines_are_not_shuffled_by_name_for_their_corrections(spark, data_root):
    plan = correct_deal_names(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rightHint=(strategy=broadcast)") == 3
