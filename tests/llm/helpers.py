"""Small document tables for tests. All texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, hash string, row int"


def documents(spark, texts: list[str | None], sources: str = "ab"):
    """One document per text; ``hash`` and ``row`` clash with names that operators use."""
    rows = [(i, t, "en", sources[i % len(sources)], "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(seed: int, words: int = 30) -> str:
    """Made-up prose that differs for each seed."""
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 9973}" for i in range(words))
