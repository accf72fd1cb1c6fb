"""The text operators over stored tables: functions of (spark, data_dir).

``data_dir`` holds ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet`` and
``pages.parquet``. Each query applies one operator to every row of its table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm.decontamination import find_leaks
from dealcraft.llm.languages import language_of, learn_languages
from dealcraft.llm.lattice_model import score_documents, vocabulary_scores
from dealcraft.llm.mixing import mix_sources
from dealcraft.llm.near_duplicates import find_near_duplicates
from dealcraft.llm.personal_data import KINDS as PERSONAL_KINDS
from dealcraft.llm.personal_data import personal_data
from dealcraft.llm.quality_classifier import classify_quality
from dealcraft.llm.quality_rules import fences, judge, measure
from dealcraft.llm.repeated_text import find_repeated
from dealcraft.llm.secret_scan import KINDS as SECRET_KINDS
from dealcraft.llm.secret_scan import secrets_in
from dealcraft.llm.url_filter import filter_urls
from dealcraft.llm.vector_clusters import cluster_vectors
from dealcraft.llm.vector_codes import encode, train_codebooks

#: Host, directory and action of the address rules.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(docs: DataFrame, spans: Column, kinds: tuple[str, ...], plain) -> DataFrame:
    """Counts and a digest of the plain findings, and a list of all findings."""
    base = F.filter("spans", plain)

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *map(number, kinds),
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality and not toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = _table(spark, data_dir, "labels")
    scored = classify_quality(docs, "doc_id", "text", "lang", "source", labels, good)
    return scored.select("doc_id", "quality_score.*")


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when text that an earlier one has is removed."""
    docs = _table(spark, data_dir, "documents")
    return find_repeated(docs, "doc_id", "text", with_text=False).drop("kept_text")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, edited copies included."""
    docs, items = (_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(docs, "doc_id", "text", items, "item_id", "text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, by four-word shingles."""
    return find_near_duplicates(_table(spark, data_dir, "documents"), "doc_id", "text", size=4)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and deciding rule for the address of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, "url", rules).select("page_id", "url_verdict.*")


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document, with spans."""
    docs = _table(spark, data_dir, "documents")
    return _span_report(docs, personal_data(F.col("text")), PERSONAL_KINDS, lambda s: ~s["disguised"])


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = measure(docs, "text").drop("text").checkpoint()  # so that texts are read once
    judged = judge(measured, fences(measured, "lang", "source"), "lang", "source")
    return judged.select("doc_id", "quality.*").drop("n_lines")


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents")
    scored = score_documents(docs, "doc_id", "text", ~held_out, vocabulary_scores(vocabulary))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document, encoded ones included, with spans."""
    docs = _table(spark, data_dir, "documents")
    return _span_report(docs, secrets_in(F.col("text")), SECRET_KINDS, lambda s: s["layers"] == 0)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mixture that tempers large sources."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, "source", "doc_id").select("doc_id", "source", "mix.*")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents")
    learned = learn_languages(docs, "doc_id", "text", "lang", ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), learned).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, and how tight the clusters are."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their error alone and per label."""
    vectors = _table(spark, data_dir, "embeddings")
    books = train_codebooks(vectors, "vec_id", "embedding")
    coded = encode(vectors, "embedding", books).select("vec_id", "label", "vector_code.*")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
