"""Sleep classifiers: assemble, fit, predict, importances, folds.

Boosted trees are MLlib's. A forest has MLlib's settings, and is grown and
applied by ``somnus.operators.forest``. Both are trained distributed over the
training table. Null features count as 0. Our scalar output
columns ``prediction`` / ``probability`` are derived from MLlib's own
(renamed) columns, so they never collide.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.functions.columns import series_md5_fold
from somnus.operators.forest import Forest, Settings, fit_forest
from somnus.sources.io import table_exists

# Forest settings: 500 trees, at least 25 rows per leaf, seed 42, and
# a depth limit. With more than 25 x 2**16 training rows it binds before the leaf size.
FOREST_TREES = 500
FOREST_MIN_LEAF = 25
FOREST_MAX_DEPTH = 16
# Training rows of a forest at most. Beyond that, long recordings are thinned to a common quota.
FOREST_ROWS = 20_000_000
# Boosted settings: 100 rounds at learning rate 0.07649523437092402, trees of
# at most 204 leaves (depth 7 gives at most 128), seed 42.
BOOSTED_ROUNDS = 100
BOOSTED_RATE = 0.07649523437092402
BOOSTED_MAX_DEPTH = 7
SEED = 42

_VEC, _LABEL, _RAW, _PROB, _PRED = "_features", "_label", "_raw", "_prob", "_pred"


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the feature vector; null features become 0."""
    filled = df.fillna(0, subset=features)
    return VectorAssembler(inputCols=features, outputCol=_VEC).transform(filled)


def forest(
    trees: int = FOREST_TREES,
    min_leaf: int = FOREST_MIN_LEAF,
    max_depth: int = FOREST_MAX_DEPTH,
    seed: int = SEED,
) -> RandomForestClassifier:
    """The settings of a forest, which ``fit`` grows."""
    return RandomForestClassifier(
        numTrees=trees,
        minInstancesPerNode=min_leaf,
        maxDepth=max_depth,
        seed=seed,
        cacheNodeIds=True,  # else every level walks each row down all trees again
        featureSubsetStrategy="sqrt",
        featuresCol=_VEC,
        labelCol=_LABEL,
        rawPredictionCol=_RAW,
        probabilityCol=_PROB,
        predictionCol=_PRED,
    )


def boosted(
    rounds: int = BOOSTED_ROUNDS,
    rate: float = BOOSTED_RATE,
    max_depth: int = BOOSTED_MAX_DEPTH,
    seed: int = SEED,
) -> GBTClassifier:
    gbt = GBTClassifier(
        maxIter=rounds,
        stepSize=rate,
        maxDepth=max_depth,
        seed=seed,
        featuresCol=_VEC,
        labelCol=_LABEL,
        predictionCol=_PRED,
    )
    return gbt.setRawPredictionCol(_RAW).setProbabilityCol(_PROB)


def fit(estimator, train: DataFrame, features: list[str], label: str = "asleep"):
    """Fit ``estimator`` on ``train`` with a 0/1 label from the boolean ``label``.

    Training reads the rows many times. They are few bytes, so the
    table has few files; dealt out evenly, they keep every core busy.
    """
    even = train.select(*features, label).repartition(max(2, train.sparkSession.sparkContext.defaultParallelism))
    if isinstance(estimator, RandomForestClassifier):
        settings = Settings(estimator.getNumTrees(), estimator.getMinInstancesPerNode(), estimator.getMaxDepth(), estimator.getMaxBins(), estimator.getSeed())
        return fit_forest(even.fillna(0, subset=features), features, label, settings)
    data = assemble(even, features).withColumn(_LABEL, F.col(label).cast("double"))
    return estimator.fit(data.select(_VEC, _LABEL))


def predict(model, df: DataFrame, features: list[str]) -> DataFrame:
    """Add ``probability`` of asleep and ``prediction`` (1 when above one half)."""
    if isinstance(model, Forest):
        scored = model.add_probability(df.fillna(0, subset=features), features)
    else:
        scored = model.transform(assemble(df, features))
        scored = scored.withColumn("probability", vector_to_array(F.col(_PROB))[1].cast("double"))
    return scored.withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("tinyint")
    ).drop(_VEC, _RAW, _PROB, _PRED)


def training_summary(model, train: DataFrame, features: list[str], label: str = "asleep") -> DataFrame:
    """One row: training rows, asleep rows and training accuracy."""
    scored = predict(model, train, features)
    return scored.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.count(F.when(F.col(label), 1)).alias("asleep_rows"),
        F.avg((F.col("prediction") == F.col(label).cast("tinyint")).cast("double")).alias("training_accuracy"),
    )


def importances(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """Feature importances of a fitted tree ensemble, ranked (ties by name)."""
    found = model.featureImportances
    values = (found if isinstance(model, Forest) else found.toArray()).tolist()
    rows = sorted(zip(features, values), key=lambda fv: (-fv[1], fv[0]))
    return spark.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(rows)],
        "feature string, importance double, rank int",
    )


def save(model, path: str) -> None:
    if isinstance(model, Forest):
        model.save(path)
    else:
        model.write().overwrite().save(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """True when a model was completely written at ``path``: its trees come after its metadata."""
    return table_exists(spark, path + "/data")


def load_forest(path: str) -> Forest:
    return Forest.load(path)


def load_boosted(path: str) -> GBTClassificationModel:
    return GBTClassificationModel.load(path)


def with_folds(df: DataFrame, folds: int = 5) -> DataFrame:
    """Add ``fold``: every series in exactly one fold, from the MD5 of its id."""
    return df.withColumn("fold", series_md5_fold("series_id", folds))


def fold_accuracy(scored: DataFrame, label: str = "asleep") -> DataFrame:
    """Per fold: series, rows and the share of rows predicted correctly."""
    return scored.groupBy("fold").agg(
        F.countDistinct("series_id").alias("series"),
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col(label).cast("tinyint")).cast("double")).alias("accuracy"),
    )
