"""All stages of the corpus pipeline over a small table. Texts, addresses and items are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import sentence

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, position string, mix int, "
    "quality string, `rank` int, component_id int, `a.b` string"
)


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    item = sentence(900, 40)
    clean = {n: sentence(n, 60) for n in range(60)}
    texts = [
        *clean.items(),
        (60, clean[3]),
        (61, clean[4] + " more"),
        (62, f"{sentence(901, 20)} {item} {sentence(902, 20)}"),
        (63, f"{sentence(903, 30)} ann@example.com {sentence(904, 30)}"),
        (64, None),
        (65, ""),
        (66, "too short"),
        (5, clean[5]),
        (6, sentence(905, 60)),
        (None, sentence(906, 60)),
        (None, sentence(906, 60)),
    ]
    rows = [
        (i, t, [None, "en", "de"][n % 3], [None, "x", "y"][n % 2 + n % 3 // 2], len(t or ""), "p", 7, "good", 3, 4, "dot")
        for n, (i, t) in enumerate(texts)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns[:-1] == [f.name for f in spark.read.parquet(f"{scratch}/documents.parquet").schema]
    got = out.orderBy("mix_position").collect()
    ids = [r.doc_id for r in got]
    assert sorted(i for i in ids if i is not None) == [*range(60), 63] and ids.count(None) == 2
    assert {(r.position, r.mix, r.quality, r["rank"], r.component_id, r["a.b"]) for r in got} == {("p", 7, "good", 3, 4, "dot")}
    masked = next(r for r in got if r.doc_id == 63)
    assert "[email]" in masked.text and masked.n_chars == len(masked.text)
    assert all(r.text == clean[r.doc_id] for r in got if r.doc_id in clean and r.doc_id != 6)


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).where(F.lit(True)).count() == 0
