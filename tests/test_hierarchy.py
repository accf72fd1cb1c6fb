"""Top-parent resolution against a brute-force walk on random ownership graphs."""

from __future__ import annotations

import random

from dealcraft.operators.hierarchy import top_parents


def _brute_force(parent: dict) -> dict:
    tops = {}
    for start in parent:
        seen, node = [], start
        while node not in seen:
            seen.append(node)
            nxt = parent.get(node)
            if nxt is None or nxt not in parent:
                break
            node = nxt
        if parent.get(node) is None or parent.get(node) not in parent:
            tops[start] = node
        else:
            cycle = seen[seen.index(node):]
            tops[start] = min(cycle)
    return tops


def test_matches_brute_force_with_chains_cycles_and_unknown_parents(spark):
    rng = random.Random(7)
    for trial in range(3):
        nodes = [f"n{i:03d}" for i in range(60)]
        parent = {}
        for n in nodes:
            roll = rng.random()
            if roll < 0.2:
                parent[n] = None
            elif roll < 0.3:
                parent[n] = f"missing{rng.randint(0, 5)}"
            else:
                parent[n] = rng.choice(nodes)
        # A long chain and a self loop.
        for i in range(40, 59):
            parent[nodes[i]] = nodes[i + 1]
        parent[nodes[59]] = nodes[59]
        links = spark.createDataFrame(list(parent.items()), "node string, parent string")
        got = {r["node"]: r["top"] for r in top_parents(links).collect()}
        assert got == _brute_force(parent), trial
