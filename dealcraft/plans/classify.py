"""Won/lost deal classification: features, splits, weighted models, evaluation, scoring.

Features are five numeric master columns (duration, list price, company revenue, head
count, agent win rate) and integer codes of product, office and series, numbered in
sorted (binary) order of their values with null read as 'Unknown'. Trees use the codes as
ordered numbers, so the codes carry no categorical metadata. A CRM without product series
has no series code. A saved model comes with its codes; values that are newer share the next
code, so that every complete deal gets a score.

Rows are split 80/20, keeping class shares exactly and reproducibly (see
:mod:`dealcraft.operators.splits`). Two models are trained on the 80%, all of them (see
:mod:`dealcraft.operators.trees`), and kept as MLlib models:

* a random forest of 300 trees, depth at most 10, each row weighted
  ``n / (2 n_class)`` (balanced classes);
* gradient-boosted trees, 300 rounds of depth 5 at rate 0.05, won rows weighted
  ``n_lost / n_won``.

The agent win rate feature is computed over all master rows, hold-out labels included,
as the cleaning job defines it; :func:`agent_win_rate_leak_free` gives the training-only
alternative.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealcraft.functions import round_half_even
from dealcraft.operators.lineage import broadcast_if_small, stored_copy
from dealcraft.operators.metrics import classification_report, roc_auc
from dealcraft.operators.splits import stratified_folds, stratified_split
from dealcraft.operators.trees import BoostedTrees, Forest, MergedRows, merged_rows
from dealcraft.plans.marts import load_master
from dealcraft.plans.master import ROW_KEY, require_master_columns
from dealcraft.plans.master_sql import over_master
from dealcraft.plans.runs import model_folder
from dealcraft.plans.training import fit_all
from dealcraft.sources.outputs import read_optional_parquet, write_parquet_table

NUMERIC_FEATURES = ("deal_duration_days", "sales_price", "revenue", "employees", "agent_win_rate")
CATEGORY_COLUMNS = ("product", "regional_office", "series")
CODE_COLUMNS = tuple(f"{c}_code" for c in CATEGORY_COLUMNS)
MODEL_FEATURES = NUMERIC_FEATURES + CODE_COLUMNS
LABEL = "is_won"
UNKNOWN_CATEGORY = "Unknown"

#: Master columns that classifier rows are made of.
CLASSIFIER_INPUT = ("opportunity_id", "sales_agent", *NUMERIC_FEATURES, *CATEGORY_COLUMNS, LABEL)

CLASSIFIER_COLUMNS = ("opportunity_id",) + NUMERIC_FEATURES + CODE_COLUMNS + (LABEL,)


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings of the win classifiers."""

    test_share: float = 0.2
    forest_trees: int = 300
    forest_max_depth: int = 10
    boost_rounds: int = 300
    boost_rate: float = 0.05
    boost_depth: int = 5
    folds: int = 5
    seed: int = 42


DEFAULT_CLASSIFIER = ClassifierSettings()


def category_codes_from_master(master: DataFrame) -> DataFrame:
    """(column_name, value, code): 0-based position of each value in binary sort order."""
    order = Window.partitionBy("column_name").orderBy("value")
    return _category_values(master).withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def _category_values(master: DataFrame) -> DataFrame:
    """(column_name, value) of each category column that the master has."""
    columns = [c for c in CATEGORY_COLUMNS if c in master.columns]
    pairs = [F.struct(F.lit(c).alias("column_name"), _category(c).alias("value")) for c in columns]
    return master.select(F.inline(F.array(*pairs))).distinct()


def _category(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(UNKNOWN_CATEGORY))


def with_newer_values(codes: DataFrame, rows: DataFrame) -> DataFrame:
    """Saved codes, and one more code per column for all values of ``rows`` that lack one."""
    newer = _category_values(rows).join(codes, ["column_name", "value"], "left_anti")
    following = codes.groupBy("column_name").agg((F.max("code") + 1).alias("code"))
    return codes.unionByName(newer.join(following, "column_name"))


def features_of(rows: DataFrame) -> list[str]:
    """The model's features among the columns, in their fixed order."""
    return [c for c in MODEL_FEATURES if c in rows.columns]


def classifier_rows(master: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Feature rows: numeric features, category codes and the label, complete rows only.

    Keeps ``opportunity_id``, ``sales_agent`` and the row key alongside.
    """
    require_master_columns(master, (LABEL,))
    codes = broadcast_if_small(codes if codes is not None else category_codes_from_master(master))
    rows = master
    for c in [c for c in CATEGORY_COLUMNS if c in master.columns]:
        lookup = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("code").alias(f"{c}_code")
        )
        rows = rows.join(
            lookup, _category(c) == F.col(f"_{c}_value"), "left"
        ).drop(f"_{c}_value")
    keep = [c for c in (ROW_KEY,) if c in master.columns]
    return rows.dropna(subset=[*features_of(rows), LABEL]).select(
        "opportunity_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[c for c in CODE_COLUMNS if c in rows.columns],
        F.col(LABEL).cast("int").alias(LABEL),
        "sales_agent",
        *keep,
    )


def split_rows(rows: DataFrame, settings: ClassifierSettings = DEFAULT_CLASSIFIER) -> DataFrame:
    """Classifier rows with a reproducible stratified 'train' / 'test' split."""
    return stratified_split(rows, LABEL, ROW_KEY, settings.test_share, settings.seed)


def class_weights_of(train: DataFrame) -> DataFrame:
    """Per class of the training rows: count, balanced weight and boosting weight."""
    counts = {
        int(r[LABEL]): int(r["n"])
        for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 == 0 or n1 == 0:
        raise ValueError("both classes need training rows to weight them")
    n = n0 + n1
    spark = train.sparkSession
    rows = [(0, n0, n / (2.0 * n0), 1.0), (1, n1, n / (2.0 * n1), n0 / n1)]
    return spark.createDataFrame(
        rows, "is_won int, train_rows long, balanced_weight double, positive_weight double"
    )


def _with_features(rows: DataFrame) -> DataFrame:
    """The rows with their features as one vector."""
    return VectorAssembler(inputCols=features_of(rows), outputCol="features").transform(rows)


def _forest(weights: dict[str, tuple[float, float]], settings: ClassifierSettings) -> Forest:
    return Forest(weights["balanced_weight"], settings.forest_trees, settings.forest_max_depth, settings.seed)


def _boosted(weights: dict[str, tuple[float, float]], settings: ClassifierSettings) -> BoostedTrees:
    return BoostedTrees(
        weights["positive_weight"], settings.boost_rounds, settings.boost_rate, settings.boost_depth
    )


def win_probability(model, rows: DataFrame, prob_col: str) -> DataFrame:
    """Score rows with a fitted classifier; ``prob_col`` is the probability of a win."""
    scored = model.transform(_with_features(rows))
    return scored.withColumn(prob_col, vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


@dataclass
class Classifiers:
    """The two fitted classifiers and the hold-out predictions."""

    forest: object
    boosted: object
    results: DataFrame
    scored_test: DataFrame


def _training_rows(split: DataFrame) -> tuple[MergedRows, dict[str, tuple[float, float]]]:
    """All 'train' rows as the models are fitted on them, and the weights of lost and won ones."""
    train = split.where(F.col("split") == "train")
    lost, won = class_weights_of(train).orderBy(LABEL).collect()
    weights = {c: (lost[c], won[c]) for c in ("balanced_weight", "positive_weight")}
    return merged_rows(train, features_of(train), LABEL), weights


def fit_boosted(split: DataFrame, settings: ClassifierSettings = DEFAULT_CLASSIFIER) -> GBTClassificationModel:
    """The boosted classifier alone, fitted on stored 'train' rows."""
    train, weights = _training_rows(split)
    model = _boosted(weights, settings).fit(train)
    train.blocks.unpersist()
    return model


def train_classifiers(
    split: DataFrame, settings: ClassifierSettings = DEFAULT_CLASSIFIER
) -> Classifiers:
    """Fit both weighted classifiers on 'train' rows and score the 'test' rows.

    The split rows are stored first, so the fits and the scoring read them from the
    shared checkpoint folder instead of recomputing the master behind them.
    """
    split = stored_copy(split)
    train, weights = _training_rows(split)
    forest, boosted = fit_all([(_forest(weights, settings), train), (_boosted(weights, settings), train)])
    train.blocks.unpersist()
    test = split.where(F.col("split") == "test")
    scored = win_probability(forest, test, "_rf_prob")
    scored = win_probability(boosted, scored, "_gbt_prob")
    results = scored.select(
        "opportunity_id",
        F.col(LABEL).alias("actual"),
        (F.col("_rf_prob") > 0.5).cast("int").alias("rf_predicted"),
        round_half_even("_rf_prob", 2).alias("rf_win_prob"),
        (F.col("_gbt_prob") > 0.5).cast("int").alias("gbt_predicted"),
        round_half_even("_gbt_prob", 2).alias("gbt_win_prob"),
    )
    return Classifiers(forest, boosted, results, scored)


def classify_from_master(
    spark: SparkSession,
    master: DataFrame,
    output_dir: str,
    settings: ClassifierSettings = DEFAULT_CLASSIFIER,
) -> DataFrame:
    """The classification job: split, train, save models, codes and results; return them.

    ``master`` must carry a unique ``_row_key``; a master read back from files can use
    its line identity for that.
    """
    require_master_columns(master, (LABEL, ROW_KEY))
    codes = category_codes_from_master(master)
    split = split_rows(classifier_rows(master, codes), settings)
    fitted = train_classifiers(split, settings)
    base = output_dir.rstrip("/")
    fitted.forest.write().overwrite().save(f"{base}/models/classifier_forest")
    save_for_scoring(fitted.boosted, codes, base)
    write_parquet_table(fitted.results, f"{base}/classification_results")
    return spark.read.parquet(f"{base}/classification_results")


def classifier_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the classifier reads of the master, stored once for all jobs that pass over it."""
    return load_master(spark, data_dir, *CLASSIFIER_INPUT, stored=True)


def _master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier rows of the master built from ``data_dir``.

    The master is stored first: the rows need it twice (category codes and the
    rows themselves) and splits pass over the rows several times.
    """
    return classifier_rows(classifier_master(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of product, office and series values, in sorted order."""
    return category_codes_from_master(load_master(spark, data_dir))


def classifier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows of the won/lost classifier."""
    return features_table(_master_rows(spark, data_dir))


def features_table(rows: DataFrame) -> DataFrame:
    """The columns of the feature table among those of classifier rows."""
    return rows.select(*[c for c in CLASSIFIER_COLUMNS if c in rows.columns])


def win_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible stratified 80/20 split of the classifier rows."""
    return split_rows(_master_rows(spark, data_dir)).select("opportunity_id", LABEL, "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and boosting weights per class of the training rows."""
    split = split_rows(_master_rows(spark, data_dir))
    return class_weights_of(split.where(F.col("split") == "train"))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, won rows and win rate of each split."""
    split = split_rows(_master_rows(spark, data_dir))
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("won_rows"),
    ).withColumn("win_rate", F.col("won_rows") / F.col("rows"))


def agent_win_rate_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent win rates from training rows only, free of hold-out labels."""
    split = split_rows(_master_rows(spark, data_dir))
    train = split.where((F.col("split") == "train") & F.col("sales_agent").isNotNull())
    return train.groupBy("sales_agent").agg(
        F.count(F.lit(1)).alias("train_deals"),
        F.sum(LABEL).cast("long").alias("train_won"),
    ).withColumn(
        "win_rate", round_half_even(F.col("train_won").cast("double") / F.col("train_deals"), 2)
    )


def deal_win_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of both classifiers; the models are saved for later scoring."""
    master = classifier_master(spark, data_dir)
    return classify_from_master(spark, master, model_folder(spark, "win_classifier", data_dir))


def evaluation_of(scored_test: DataFrame) -> DataFrame:
    """(model, metric, value) for both classifiers on scored hold-out rows."""
    spark = scored_test.sparkSession
    parts = []
    for model, prob in (("forest", "_rf_prob"), ("boosted", "_gbt_prob")):
        preds = scored_test.select(
            F.col(LABEL).alias("label"), (F.col(prob) > 0.5).cast("int").alias("predicted"), prob
        ).cache()
        report = classification_report(preds).select(F.lit(model).alias("model"), "metric", "value")
        auc = roc_auc(preds, "label", prob)
        parts.append(report)
        parts.append(spark.createDataFrame([(model, "auc", auc)], "model string, metric string, value double"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def win_classifier_evaluation(
    spark: SparkSession, data_dir: str, settings: ClassifierSettings = DEFAULT_CLASSIFIER
) -> DataFrame:
    """Per-class precision, recall and F1, accuracy, macro/weighted F1 and AUC of both models."""
    split = split_rows(_master_rows(spark, data_dir), settings)
    return evaluation_of(train_classifiers(split, settings).scored_test)


def save_for_scoring(model: GBTClassificationModel, codes: DataFrame, folder: str) -> None:
    """Save the boosted classifier with its category codes, in place of any earlier one.

    Both go to a new folder, and a table that names it is written last. A save that is cut
    short therefore never leaves a model with other codes, or half a model.
    """
    version = uuid.uuid4().hex
    model.save(f"{folder}/models/boosted-{version}/model")
    write_parquet_table(codes.coalesce(1), f"{folder}/models/boosted-{version}/codes")
    named = codes.sparkSession.createDataFrame([(version,)], "version string")
    write_parquet_table(named.coalesce(1), f"{folder}/models/boosted")


def saved_for_scoring(spark: SparkSession, folder: str) -> tuple[GBTClassificationModel, DataFrame] | None:
    """The boosted classifier and its codes as last saved, or None without a complete one."""
    named = read_optional_parquet(spark, f"{folder}/models/boosted")
    if named is None:
        return None
    path = f"{folder}/models/boosted-{named.first()['version']}"
    return GBTClassificationModel.load(f"{path}/model"), spark.read.parquet(f"{path}/codes")


def trained_for_scoring(
    spark: SparkSession,
    master: Callable[[], DataFrame],
    folder: str,
    settings: ClassifierSettings = DEFAULT_CLASSIFIER,
) -> tuple[GBTClassificationModel, DataFrame]:
    """The saved boosted classifier and its codes; trained first only where none is saved."""
    if saved_for_scoring(spark, folder) is None:
        train_for_scoring(master(), folder, settings)
    return saved_for_scoring(spark, folder)


def train_for_scoring(
    master: DataFrame, folder: str, settings: ClassifierSettings = DEFAULT_CLASSIFIER
) -> None:
    """Fit and save the boosted classifier alone, as the classification job would."""
    codes = category_codes_from_master(master)
    split = stored_copy(split_rows(classifier_rows(master, codes), settings))
    save_for_scoring(fit_boosted(split, settings), codes, folder)


def batch_score_deals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ClassifierSettings = DEFAULT_CLASSIFIER,
) -> DataFrame:
    """Score every classifier row with the saved boosted model.

    The model is the one that the classification job saved for these tables. Only where
    there is none yet, it is trained first.
    """
    folder = (output_dir or model_folder(spark, "win_classifier", data_dir)).rstrip("/")
    master = classifier_master(spark, data_dir)
    model, codes = trained_for_scoring(spark, lambda: master, folder, settings)
    return score_deals(master, model, codes)


def score_deals(master: DataFrame, model: GBTClassificationModel, codes: DataFrame) -> DataFrame:
    """Score every complete deal of a master with a classifier and the codes it was trained with."""
    scored = win_probability(model, classifier_rows(master, with_newer_values(codes, master)), "win_prob")
    return scored.select(
        "opportunity_id",
        LABEL,
        "win_prob",
        (F.col("win_prob") > 0.5).cast("int").alias("predicted"),
    )


def win_classifier_cross_validation(
    spark: SparkSession, data_dir: str, settings: ClassifierSettings = DEFAULT_CLASSIFIER
) -> DataFrame:
    """Five-fold stratified accuracy of the boosted classifier over all classifier rows.

    Every fold's model uses the won-row weight of the 80% training split, as the
    production model does.
    """
    rows = _master_rows(spark, data_dir)
    weights = class_weights_of(split_rows(rows, settings).where(F.col("split") == "train"))
    positive = {r[LABEL]: r["positive_weight"] for r in weights.collect()}
    estimator = _boosted({"positive_weight": (positive[0], positive[1])}, settings)
    features = features_of(rows)
    folded = stored_copy(stratified_folds(rows, LABEL, ROW_KEY, settings.folds, settings.seed))
    folds = range(1, settings.folds + 1)
    others = [merged_rows(folded.where(F.col("fold") != k), features, LABEL) for k in folds]
    models = fit_all([(estimator, rest) for rest in others], settings.folds)
    for rest in others:
        rest.blocks.unpersist()
    results = []
    for k, model in zip(folds, models):
        held = win_probability(model, folded.where(F.col("fold") == k), "win_prob")
        stats = held.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if((F.col("win_prob") > 0.5).cast("int") == F.col(LABEL)).alias("hits"),
        ).first()
        results.append((k, int(stats["n"]), stats["hits"] / stats["n"] if stats["n"] else None))
    df = spark.createDataFrame(results, "fold int, test_rows long, accuracy double")
    return df.withColumns(
        {
            "mean_accuracy": F.avg("accuracy").over(_whole()),
            "sd_accuracy": F.stddev_pop("accuracy").over(_whole()),
        }
    )


def _whole():
    return Window.partitionBy()


def win_rate_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of predicting a win when the agent's win rate exceeds 0.5."""
    rows = _master_rows(spark, data_dir).select(
        F.col(LABEL).alias("label"), (F.col("agent_win_rate") > 0.5).cast("int").alias("predicted")
    )
    return classification_report(rows, with_support=True).select("metric", "value")


def win_rate_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the agent win rate as a win score, with class counts."""
    rows = _master_rows(spark, data_dir).select(LABEL, "agent_win_rate").cache()
    counts = rows.agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    ).first()
    auc = roc_auc(rows, LABEL, "agent_win_rate")
    return spark.createDataFrame(
        [(auc, int(counts["positives"]), int(counts["negatives"]))],
        "auc double, positives long, negatives long",
    )


HISTOGRAM_BINS = 20


def score_histogram(rows: DataFrame, label: str, score: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of ``score`` per class, each class over its own range.

    A class whose scores are all equal spans [value - 0.5, value + 0.5]. A score falls in
    bin b when lower(b) <= score < upper(b), the last bin also holding the maximum; the
    bin is found arithmetically and then checked against the computed edges.
    """
    ranges = rows.groupBy(label).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    ranges = ranges.select(
        label,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def lower(b):
        return F.col("lo") + (b - 1) * F.col("w")

    def upper(b):
        return F.col("lo") + b * F.col("w")

    scored = rows.select(label, score).join(F.broadcast(ranges), label, "inner")
    guess = F.floor((F.col(score) - F.col("lo")) / F.col("w")).cast("int") + 1
    scored = scored.withColumn("_b", F.least(F.greatest(guess, F.lit(1)), F.lit(bins)))
    scored = scored.withColumn(
        "_b",
        F.when((F.col("_b") > 1) & (F.col(score) < lower(F.col("_b"))), F.col("_b") - 1)
        .when((F.col("_b") < bins) & (F.col(score) >= upper(F.col("_b"))), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = scored.groupBy(label, F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, [label, "bin"], "left").select(
        F.col(label).cast("int").alias(label),
        F.col("bin").cast("int"),
        lower(F.col("bin")).alias("lower"),
        upper(F.col("bin")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def win_rate_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of the agent win rate for won and for lost deals."""
    return score_histogram(_master_rows(spark, data_dir), LABEL, "agent_win_rate")


def importances(model, rows: DataFrame) -> dict[str, float]:
    """A classifier's importance of each feature, named by its master column."""
    names = [c.removesuffix("_code") for c in features_of(rows)]
    return dict(zip(names, map(float, model.featureImportances.toArray()), strict=True))


def boosted_classifier_importances(
    spark: SparkSession, data_dir: str, settings: ClassifierSettings = DEFAULT_CLASSIFIER
) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the boosted classifier trained on the 80% split."""
    split = stored_copy(split_rows(_master_rows(spark, data_dir), settings))
    return list(importances(fit_boosted(split, settings), split).items())


def classifier_forest_importances(
    spark: SparkSession, data_dir: str, settings: ClassifierSettings = DEFAULT_CLASSIFIER
) -> DataFrame:
    """Named feature importances of both win classifiers, side by side."""
    split = stored_copy(split_rows(_master_rows(spark, data_dir), settings))
    fitted = train_classifiers(split, settings)
    forest, boosted = (importances(m, split) for m in (fitted.forest, fitted.boosted))
    rows = [(feature, forest[feature], boosted[feature]) for feature in forest]
    return spark.createDataFrame(rows, "feature string, forest_importance double, boosted_importance double")


# Reference SQL (DuckDB) for the exact classifier tables above.

_CODES_CTE = """
, codes AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'product' AS column_name, coalesce(product, 'Unknown') AS value
        FROM master
        UNION SELECT DISTINCT 'regional_office', coalesce(regional_office, 'Unknown') FROM master
        UNION SELECT DISTINCT 'series', coalesce(series, 'Unknown') FROM master)
),
rows AS (
  SELECT m.opportunity_id,
         CAST(m.deal_duration_days AS DOUBLE) AS deal_duration_days,
         CAST(m.sales_price AS DOUBLE) AS sales_price, CAST(m.revenue AS DOUBLE) AS revenue,
         CAST(m.employees AS DOUBLE) AS employees,
         CAST(m.agent_win_rate AS DOUBLE) AS agent_win_rate,
         cp.code AS product_code, co.code AS regional_office_code, cs.code AS series_code,
         CAST(m.is_won AS INTEGER) AS is_won
  FROM master m
  LEFT JOIN codes cp ON cp.column_name = 'product' AND cp.value = coalesce(m.product, 'Unknown')
  LEFT JOIN codes co ON co.column_name = 'regional_office'
                    AND co.value = coalesce(m.regional_office, 'Unknown')
  LEFT JOIN codes cs ON cs.column_name = 'series' AND cs.value = coalesce(m.series, 'Unknown')
  WHERE m.deal_duration_days IS NOT NULL AND m.sales_price IS NOT NULL
    AND m.revenue IS NOT NULL AND m.employees IS NOT NULL AND m.agent_win_rate IS NOT NULL
    AND m.is_won IS NOT NULL
)
"""

CATEGORY_CODES_SQL = over_master(_CODES_CTE + "SELECT column_name, value, code FROM codes")

CLASSIFIER_FEATURES_SQL = over_master(_CODES_CTE + "SELECT * FROM rows")

# Test rows per class: ceil(0.2 n) in all, floor shares first, then largest remainders
# (equal remainders: won class first).
_QUOTAS_CTE = """
, classes AS (SELECT is_won, count(*) AS n_c FROM rows GROUP BY is_won),
totals AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS t FROM classes),
shares AS (
  SELECT c.is_won, c.n_c, (x.t * c.n_c) // x.n AS base, (x.t * c.n_c) % x.n AS remainder,
         x.t - sum((x.t * c.n_c) // x.n) OVER () AS missing
  FROM classes c, totals x),
quotas AS (
  SELECT is_won, n_c,
         base + CASE WHEN row_number() OVER (ORDER BY remainder DESC, is_won DESC) <= missing
                     THEN 1 ELSE 0 END AS test_rows
  FROM shares)
"""

CLASS_WEIGHTS_SQL = over_master(
    _CODES_CTE
    + _QUOTAS_CTE
    + """
, train AS (SELECT is_won, CAST(n_c - test_rows AS BIGINT) AS train_rows FROM quotas)
SELECT t.is_won, t.train_rows,
       CAST(sum(train_rows) OVER () AS DOUBLE) / (2.0 * t.train_rows) AS balanced_weight,
       CASE WHEN t.is_won = 1
            THEN CAST((SELECT train_rows FROM train WHERE is_won = 0) AS DOUBLE) / t.train_rows
            ELSE 1.0 END AS positive_weight
FROM train t
"""
)

SPLIT_CLASS_BALANCE_SQL = over_master(
    _CODES_CTE
    + _QUOTAS_CTE
    + """
, sizes AS (
  SELECT 'test' AS split, is_won, test_rows AS rows FROM quotas
  UNION ALL SELECT 'train', is_won, n_c - test_rows FROM quotas)
SELECT split, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN is_won = 1 THEN rows ELSE 0 END) AS BIGINT) AS won_rows,
       CAST(sum(CASE WHEN is_won = 1 THEN rows ELSE 0 END) AS DOUBLE) / sum(rows) AS win_rate
FROM sizes GROUP BY split
"""
)

_RATIO = "CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END"


def _ratio_sql(num: str, den: str) -> str:
    return _RATIO.format(num=num, den=den)


WIN_RATE_BASELINE_REPORT_SQL = over_master(
    _CODES_CTE
    + f"""
, c AS (
  SELECT count(*) FILTER (WHERE is_won = 1 AND agent_win_rate > 0.5) AS tp,
         count(*) FILTER (WHERE is_won = 0 AND agent_win_rate > 0.5) AS fp,
         count(*) FILTER (WHERE is_won = 1 AND NOT agent_win_rate > 0.5) AS fn,
         count(*) FILTER (WHERE is_won = 0 AND NOT agent_win_rate > 0.5) AS tn
  FROM rows),
p AS (
  SELECT *, {_ratio_sql('tp', 'tp + fp')} AS precision_won, {_ratio_sql('tp', 'tp + fn')} AS recall_won,
         {_ratio_sql('tn', 'tn + fn')} AS precision_lost, {_ratio_sql('tn', 'tn + fp')} AS recall_lost
  FROM c),
f AS (
  SELECT *,
         {_ratio_sql('2.0 * precision_won * recall_won', 'precision_won + recall_won')} AS f1_won,
         {_ratio_sql('2.0 * precision_lost * recall_lost', 'precision_lost + recall_lost')} AS f1_lost
  FROM p)
SELECT metric, value FROM (
  SELECT precision_lost, recall_lost, f1_lost, precision_won, recall_won, f1_won,
         {_ratio_sql('tp + tn', 'tp + fp + fn + tn')} AS accuracy,
         (f1_lost + f1_won) / 2.0 AS macro_f1,
         {_ratio_sql('f1_lost * (tn + fp) + f1_won * (tp + fn)', 'tp + fp + fn + tn')} AS weighted_f1,
         CAST(tn + fp AS DOUBLE) AS support_lost, CAST(tp + fn AS DOUBLE) AS support_won
  FROM f)
UNPIVOT (value FOR metric IN (precision_lost, recall_lost, f1_lost, precision_won, recall_won,
                              f1_won, accuracy, macro_f1, weighted_f1, support_lost, support_won))
"""
)

WIN_RATE_BASELINE_AUC_SQL = over_master(
    _CODES_CTE
    + """
, by_score AS (
  SELECT agent_win_rate AS s, count(*) FILTER (WHERE is_won = 1) AS pos,
         count(*) FILTER (WHERE is_won = 0) AS neg
  FROM rows GROUP BY agent_win_rate),
cum AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
                                                      AND 1 PRECEDING), 0) AS neg_below
        FROM by_score),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n,
               sum(pos * (neg_below + 0.5 * neg)) AS wins FROM cum)
SELECT CASE WHEN p = 0 OR n = 0 THEN NULL
            ELSE CAST(wins AS DOUBLE) / (CAST(p AS DOUBLE) * CAST(n AS DOUBLE)) END AS auc,
       CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives
FROM tot
"""
)

WIN_RATE_SCORE_HISTOGRAM_SQL = over_master(
    _CODES_CTE
    + """
, ranges AS (
  SELECT is_won,
         CASE WHEN min(agent_win_rate) = max(agent_win_rate) THEN min(agent_win_rate) - 0.5
              ELSE min(agent_win_rate) END AS lo,
         CASE WHEN min(agent_win_rate) = max(agent_win_rate) THEN max(agent_win_rate) + 0.5
              ELSE max(agent_win_rate) END AS hi
  FROM rows GROUP BY is_won),
grid AS (
  SELECT r.is_won, CAST(b.bin AS INTEGER) AS bin,
         r.lo + (b.bin - 1) * ((r.hi - r.lo) / 20.0) AS lower,
         r.lo + b.bin * ((r.hi - r.lo) / 20.0) AS upper
  FROM ranges r, range(1, 21) AS b(bin))
SELECT g.is_won, g.bin, g.lower, g.upper,
       count(x.is_won) AS rows
FROM grid g LEFT JOIN rows x
  ON x.is_won = g.is_won AND x.agent_win_rate >= g.lower
 AND (x.agent_win_rate < g.upper OR g.bin = 20)
GROUP BY g.is_won, g.bin, g.lower, g.upper
"""
)


def win_probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of the boosted classifier's hold-out win probability, for won
    and for lost deals, each over its own range: how well the model separates them."""
    split = stored_copy(split_rows(_master_rows(spark, data_dir)))
    scored = win_probability(fit_boosted(split), split.where(F.col("split") == "test"), "win_prob")
    return score_histogram(scored, LABEL, "win_prob")
