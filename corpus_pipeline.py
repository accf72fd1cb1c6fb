"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mask and mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with all their
columns. A run writes every stage's result as Parquet and reads it back, so that a stage
never repeats the work of the ones before it, and a lost executor costs one stage at most.

Documents have the columns doc_id, text, lang and source, and may have any others: those pass
through unchanged, whatever their names. A text that is null, empty or too short fails the
quality rules. Null languages and sources form groups of their own. Documents without an id
are kept and never count as duplicates or leaks. Rows that repeat an id end as one document.
An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm.decontamination import find_leaks
from dealcraft.llm.mixing import mix_sources
from dealcraft.llm.near_duplicates import find_near_duplicates
from dealcraft.llm.personal_data import masked
from dealcraft.llm.quality_rules import apply_quality_rules
from dealcraft.llm.rows import carry, restore
from dealcraft.operators.lineage import checkpoint_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    # Under other names, a column called like a result of an operator survives it.
    judged = apply_quality_rules(carry(docs, text="text", lang="lang", source="source"), "text", "lang", "source")
    return restore(docs, judged.where("quality.kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document."""
    found = find_near_duplicates(docs, "doc_id", "text").select("doc_id", "kept").checkpoint()
    left = docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti")
    several = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if several.isEmpty():
        return left.select(*_names(docs))
    # Only rows with a repeated id are brought together.
    once = left.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(several, "doc_id", "left_anti").unionByName(once).select(*_names(docs))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = find_leaks(docs, "doc_id", "text", items, "item_id", "text").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*_names(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    out = docs.withColumn("text", masked(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*_names(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order documents so that all stretches hold the sources in tempered proportions.

    Rows and files come in the order of the mixture. Their place is also in ``mix_position``,
    or in a name with more underscores where the documents have that column.
    """
    mixed = mix_sources(carry(docs, source="source", doc_id="doc_id"), "source", "doc_id")
    place = "mix_position"
    while place in docs.columns:
        place += "_"
    out = restore(docs, mixed, **{place: F.col("mix.position")})
    return out.repartitionByRange(place).sortWithinPartitions(place)


def _names(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


STAGES = [
    ("quality", filter_by_quality),
    ("near duplicates", drop_near_duplicates),
    ("leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("mixture", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents.parquet``; results go below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise ValueError("spark.checkpoint.dir is not set")
    folder = f"{base}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
