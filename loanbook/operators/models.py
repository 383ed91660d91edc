"""Default classifiers (a logistic regression with Spark MLlib and a random
forest), and a population z-score scaler.

Features stay plain double columns until the MLlib boundary, where a
``VectorAssembler`` packs them. Scaling uses the population standard
deviation (MLlib's ``StandardScaler`` uses the sample one), and the logistic
penalty is expressed per row so that ``C`` keeps its usual meaning.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.features import FEATURES, LABEL
from loanbook.operators.forest import Forest, grow_forest

VECTOR = "features"

# Logistic regression defaults: inverse penalty strength and iteration cap.
LOGISTIC_C = 0.5
LOGISTIC_MAX_ITER = 500
LOGISTIC_TOL = 1e-10
# Random forest defaults.
FOREST_TREES = 200
FOREST_DEPTH = 10
FOREST_MIN_LEAF = 20
FOREST_FEATURES_PER_SPLIT = 4
# Most rows of each class that a model is fitted on. MLlib keeps them in memory:
# 16 features of 8 bytes for two classes are about 1.3 GB over all executors.
# More rows hardly change models of this kind; scoring always covers all loans.
FIT_ROWS_PER_CLASS = 5_000_000
# Rows that one task of the logistic regression reads in each pass.
LOGISTIC_ROWS_PER_TASK = 200_000
SEED = 42
PREDICT_CUTOFF = 0.5


def assemble(df: DataFrame, features=FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR,
                           handleInvalid="error").transform(df)


def training_input(df: DataFrame, features, label_col: str, least_parts: int = 1) -> DataFrame:
    """Assembled vectors and label, persisted in equal parts: at least
    ``least_parts``, and a multiple of the session's default parallelism. MLlib's
    passes run one task per part and wait for the last one, once per tree level,
    so a few parts more than cores would leave most cores idle half of the time."""
    data = assemble(df, features).select(VECTOR, F.col(label_col).cast("double"))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    present = data.rdd.getNumPartitions()
    if present < least_parts or present % parallelism:
        data = data.repartition(math.ceil(max(present // parallelism * parallelism, least_parts, 1) / parallelism) * parallelism)
    return data.persist()


def _fit(estimator, data: DataFrame):
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


@dataclass
class PopulationScaler:
    """z = (x - mean) / sd with the population deviation; sd 0 counts as 1."""

    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, features=FEATURES) -> PopulationScaler:
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
        return cls({c: row[f"m_{c}"] for c in features}, {c: row[f"s_{c}"] for c in features})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: (F.col(c) - F.lit(m)) / F.lit(self.stds[c] if self.stds[c] else 1.0)
            for c, m in self.means.items()})

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps({"means": self.means, "stds": self.stds}),)],
                              "meta string").coalesce(1).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PopulationScaler:
        meta = json.loads(spark.read.json(path).first()["meta"])
        return cls(meta["means"], meta["stds"])


def _two_classes(df: DataFrame, label_col: str) -> int:
    counts = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    if counts.get(0, 0) == 0 or counts.get(1, 0) == 0:
        raise ValueError(f"training needs both classes; got counts {counts}")
    return sum(counts.values())


def train_logistic(train: DataFrame, features=FEATURES, label_col: str = LABEL,
                   C: float = LOGISTIC_C, max_iter: int = LOGISTIC_MAX_ITER,
                   tol: float = LOGISTIC_TOL):
    """L2 logistic regression minimising 0.5 |w|^2 + C sum(log-loss), with an
    unpenalised intercept; in MLlib's per-row scale, regParam = 1 / (C n)."""
    n = _two_classes(train, label_col)
    lr = LogisticRegression(featuresCol=VECTOR, labelCol=label_col, maxIter=max_iter,
                            regParam=1.0 / (C * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=tol,
                            family="binomial")
    return _fit(lr, training_input(train, features, label_col, math.ceil(n / LOGISTIC_ROWS_PER_TASK)))


def logistic_coefficients(model, features=FEATURES) -> list[tuple[str, float]]:
    coefs = model.coefficients.toArray().tolist()
    return [("intercept", float(model.intercept))] + list(zip(features, map(float, coefs)))


def train_forest(train: DataFrame, features=FEATURES, label_col: str = LABEL,
                 n_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
                 min_leaf: int = FOREST_MIN_LEAF, seed: int = SEED,
                 features_per_split: int = FOREST_FEATURES_PER_SPLIT) -> Forest:
    """Gini random forest with bootstrap rows and a feature subset per split."""
    n = _two_classes(train, label_col)
    return grow_forest(train, n, features, label_col, n_trees, max_depth, min_leaf, features_per_split, seed)


def predict(model, df: DataFrame, features=FEATURES, cutoff: float = PREDICT_CUTOFF) -> DataFrame:
    """Adds default_prob (probability of class 1) and prediction (1 only
    strictly above the cutoff); the input columns are kept."""
    if isinstance(model, Forest):
        scored = df.withColumn("default_prob", model.probability(features))
    else:
        scored = model.transform(assemble(df, features)).withColumn("default_prob", vector_to_array(F.col("probability"))[1])
    return (scored
            .withColumn("prediction", (F.col("default_prob") > cutoff).cast("int"))
            .drop(VECTOR, "rawPrediction", "probability"))


def feature_importance(model, features=FEATURES, top_n: int = 12) -> list[tuple[int, str, float]]:
    """The ``top_n`` features by impurity importance (which sums to 1)."""
    imp = list(zip(features, model.featureImportances.toArray().tolist()))
    imp.sort(key=lambda t: -t[1])
    return [(i + 1, f, float(v)) for i, (f, v) in enumerate(imp[:top_n])]
