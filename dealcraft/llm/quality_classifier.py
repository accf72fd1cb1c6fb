"""Learn what good documents look like from few labels and many unlabelled documents.

Two classifiers see different things: one the words of a document, the other its page
metadata, such as source, language, size and layout. They start from the labelled documents.
In each round, both judge a pool of unlabelled ones, and what one is sure of becomes a
training example for the other (co-training). At the end, labelled documents that neither
has seen calibrate and combine the two scores into one probability, for every document.

Training reads a bounded sample, chosen by a hash of the document id; scoring reads all
documents once. Null texts, languages and sources are ordinary values. Without examples of
both classes there is nothing to learn, and every probability is null.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.rows import carry, restore

ROUNDS = 2
#: How sure a classifier has to be before the other one learns from it.
SURE = 0.98
WORD_FEATURES, PAGE_FEATURES = 1 << 16, 1 << 10
#: Tasks per training step. The sample is bounded, and each task sends all weights back.
PARTS = 6
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _with_views(docs: DataFrame) -> DataFrame:
    """Columns that the two classifiers read: words, and figures about the page."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda characters: (size - F.length(F.translate(text, characters, ""))) / size
    return docs.withColumns(
        {
            "words": F.split(F.translate(text, UPPER, UPPER.lower()), r"[\x20\x09-\x0D.,]+"),
            "lang": F.coalesce(F.col("lang").cast("string"), F.lit("none")),
            "source": F.coalesce(F.col("source").cast("string"), F.lit("none")),
            "log_size": F.log10(size),
            "blank_share": share(" \n\t"),
            "line_share": share("\n") * 10,
            "sign_share": F.least(share("#*$%&|<>") * 20, F.lit(2.0)),
            "digit_share": F.least(share("0123456789") * 20, F.lit(2.0)),
        }
    )


_FIGURES = ["log_size", "blank_share", "line_share", "sign_share", "digit_share"]


def _views() -> dict[str, list]:
    """Feature stages of each classifier."""
    words = HashingTF(inputCol="words", outputCol="word_features", numFeatures=WORD_FEATURES, binary=True)
    names = FeatureHasher(inputCols=["lang", "source"], outputCol="names", numFeatures=PAGE_FEATURES)
    page = VectorAssembler(inputCols=["names", *_FIGURES], outputCol="page_features")
    return {"word": [words], "page": [names, page]}


def _learner(view: str) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=f"{view}_features",
        labelCol="good",
        weightCol="weight",
        probabilityCol=f"{view}_probability",
        rawPredictionCol=f"{view}_raw",
        predictionCol=f"{view}_prediction",
        regParam=0.002,
        maxIter=15,
    )


def _chance(view: str) -> Column:
    return vector_to_array(F.col(f"{view}_probability"))[1]


def _odds(view: str) -> Column:
    return vector_to_array(F.col(f"{view}_raw"))[1]


def _fitted(lessons: dict[str, DataFrame]) -> dict[str, LogisticRegressionModel]:
    """Both classifiers, trained at the same time: their steps are too small to fill a cluster."""
    with ThreadPoolExecutor(len(lessons)) as threads:
        fits = {v: threads.submit(_learner(v).fit, some.coalesce(PARTS)) for v, some in lessons.items()}
        return {v: fit.result() for v, fit in fits.items()}


def _first(docs: DataFrame, most: int, total: int) -> DataFrame:
    """About ``most`` documents, chosen by a hash of their id; all if there are fewer."""
    part = F.pmod(F.xxhash64(F.lit("sample"), "key"), F.lit(1_000_000))
    return docs.where(part < int(1_000_000 * min(1.0, most / max(total, 1))))


class Judge(NamedTuple):
    """Both classifiers with their features, and what combines them."""

    views: PipelineModel
    odds: VectorAssembler
    combined: LogisticRegressionModel

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add the columns of both classifiers, and ``combined``."""
        return self.combined.transform(_with_odds(self.views.transform(docs), self.odds))


def _with_odds(judged: DataFrame, odds: VectorAssembler) -> DataFrame:
    return odds.transform(judged.withColumns({"word_odds": _odds("word"), "page_odds": _odds("page")}))


def train(docs: DataFrame, labels: DataFrame, labelled: int, pool_size: int) -> Judge | None:
    """Train on ``docs`` (key, text, lang, source) and ``labels`` (key, good of 0 or 1).

    None if there are no examples of both classes to learn from and to calibrate with.
    """
    known = labels.where("key is not null and good is not null").groupBy("key").agg(F.min("good").alias("good"))
    counts = {r[0]: r[1] for r in known.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    chosen = _first(known, labelled, sum(counts.values()))
    unknown = _first(docs.join(known, "key", "left_anti"), pool_size, docs.count() - sum(counts.values()))
    features = [stage for stages in _views().values() for stage in stages]
    featured = Pipeline(stages=features).fit(_with_views(docs.limit(1)))
    weight = F.when(F.col("good") == 0, counts[1] / counts[0]).otherwise(1.0)
    columns = ["key", "word_features", "page_features", "good", "weight"]

    def prepared(some: DataFrame) -> DataFrame:
        return featured.transform(_with_views(some)).select(*columns).repartition(PARTS, "key").checkpoint()

    examples = prepared(docs.join(chosen.withColumn("weight", weight), "key"))
    pool = prepared(unknown.withColumns({"good": F.lit(0), "weight": F.lit(0.0)}))
    held_out = F.pmod(F.xxhash64(F.lit("fold"), "key"), F.lit(5)) == 0
    seen = examples.where(~held_out)
    lessons = {"word": seen, "page": seen}
    for _ in range(ROUNDS):
        models = _fitted(lessons)
        for view, other in (("word", "page"), ("page", "word")):
            judged = models[view].transform(pool).withColumn("chance", _chance(view))
            sure = judged.where((F.col("chance") > SURE) | (F.col("chance") < 1 - SURE))
            taught = sure.withColumn("good", (F.col("chance") > 0.5).cast("int"))
            lessons[other] = seen.unionByName(taught.withColumn("weight", F.lit(0.2)).select(*columns))
    models = _fitted(lessons)
    views = PipelineModel([models["word"], models["page"]])
    odds = VectorAssembler(inputCols=["word_odds", "page_odds"], outputCol="odds")
    tested = _with_odds(views.transform(examples.where(held_out)), odds)
    if tested.select("good").distinct().count() < 2:
        return None
    combined = LogisticRegression(
        featuresCol="odds", labelCol="good", weightCol="weight", probabilityCol="combined", regParam=0.001
    ).fit(tested.withColumn("weight", F.sqrt("weight")))  # between rare misses and false alarms
    combined.setPredictionCol("").setRawPredictionCol("")
    return Judge(PipelineModel([*featured.stages, *views.stages]), odds, combined)


def classify_quality(
    docs: DataFrame,
    key: str,
    text: str,
    lang: str,
    source: str,
    labels: DataFrame,
    good: Column,
    labelled: int = 20_000,
    pool: int = 10_000,
) -> DataFrame:
    """Add ``quality_score``: a struct of word_score, page_score, score and kept.

    ``labels`` has the column ``key`` and what ``good`` reads. A document is kept if its score
    is at least one half; without a score it is kept. Training reads about ``labelled`` labelled
    documents, and a ``pool`` of unlabelled ones for the classifiers to teach each other with.
    """
    carried = carry(docs, key=key, text=text, lang=lang, source=source)
    known = labels.select(F.col(key).alias("key"), good.cast("int").alias("good"))
    judge = train(carried.select("key", "text", "lang", "source"), known, labelled, pool)
    if judge is None:
        nothing = F.lit(None).cast("double")
        scores = [nothing.alias(name) for name in ("word_score", "page_score", "score")]
        return restore(docs, carried, quality_score=F.struct(*scores, F.lit(True).alias("kept")))
    score = vector_to_array("combined")[1]
    result = F.struct(
        _chance("word").alias("word_score"),
        _chance("page").alias("page_score"),
        score.alias("score"),
        (score >= 0.5).alias("kept"),
    )
    return restore(docs, judge.transform(_with_views(carried)), quality_score=result)
