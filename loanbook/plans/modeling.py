"""Model jobs: split, balance, scale, train, evaluate and explain.

One fitted run (feature preparation, split, balanced training set, scaler,
logistic regression and forest) is shared by every job of a session and
data folder, so the forest is trained once, not once per report. The feature
table, the split and the balanced training set are written as Parquet in the
session's shared checkpoint folder, which cuts their lineage before MLlib
iterates over them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.text import trim_ws
from loanbook.operators import evaluation as EV
from loanbook.operators import features as FE
from loanbook.operators import models as MO
from loanbook.operators import sampling as SA
from loanbook.operators.cleaning import OPEN_STATUSES, clean_loans, conform_schema, issue_year_expr, latest_clean_rows
from loanbook.operators.forest import Forest
from loanbook.operators.portfolio import expected_loss
from loanbook.operators.scoring import risk_tier
from loanbook.plans.features import feature_table, fitted_preparation
from loanbook.plans.ingest import clean_loan_table, exports_key
from loanbook.session import checkpoint_dir, materialize, output_dir
from loanbook.sources.tables import read_exports

LOGISTIC = "logistic_regression"
FOREST = "random_forest"


class FittedRun:
    """The steps of one run. Each is made when it is first used, so a job pays
    only for the steps it needs; fitted parts are saved as they are made. One
    seed drives the split, the resample and the forest. At most
    ``fit_rows_per_class`` training loans of each class are learned from."""

    def __init__(self, spark: SparkSession, data_dir: str, forest_trees: int, forest_depth: int,
                 nrows: int | None, seed: int, fit_rows_per_class: int = MO.FIT_ROWS_PER_CLASS):
        checkpoint_dir(spark)
        self.fit_rows_per_class = fit_rows_per_class
        self.spark, self.data_dir, self.nrows, self.seed = spark, data_dir, nrows, seed
        self.forest_trees, self.forest_depth = forest_trees, forest_depth

    @cached_property
    def folder(self) -> str:
        """Where this run's fitted parts are saved."""
        return output_dir(self.spark, f"models_first_{self.nrows}_rows" if self.nrows else "models")

    @cached_property
    def loans(self) -> DataFrame:
        return clean_loan_table(self.spark, self.data_dir, self.nrows)

    @cached_property
    def features(self) -> DataFrame:
        return feature_table(self.spark, self.data_dir, self.nrows)

    @cached_property
    def prep(self) -> FE.Preparation:
        prep = fitted_preparation(self.spark, self.data_dir, self.nrows)
        prep.save(self.spark, self.folder + "/preparation")
        return prep

    @cached_property
    def split(self) -> DataFrame:
        return materialize(SA.stratified_split(self.features, seed=self.seed), "split")

    @cached_property
    def balanced(self) -> DataFrame:
        # One row per loan on both sides, so this join has no hot key.
        training = SA.bounded_training(self.split, self.fit_rows_per_class).where("split = 'train'")
        split_features = training.join(self.features.drop("loan_status"), "loan_id")
        return materialize(SA.upsample_minority(split_features, seed=self.seed).drop("draw"), "balanced")

    @cached_property
    def scaler(self) -> MO.PopulationScaler:
        scaler = MO.PopulationScaler.fit(self.balanced)
        scaler.save(self.spark, self.folder + "/scaler")
        return scaler

    @cached_property
    def logistic(self):
        model = MO.train_logistic(self.scaler.transform(self.balanced))
        model.write().save(self.folder + "/logistic")
        return model

    @cached_property
    def forest(self):
        model = MO.train_forest(self.balanced, n_trees=self.forest_trees, max_depth=self.forest_depth, seed=self.seed)
        model.save(self.spark, self.folder + "/forest")
        return model

    def save_scorer(self) -> None:
        """Make sure that ``folder`` holds the preparation and the forest."""
        self.prep, self.forest

    def test_rows(self) -> DataFrame:
        test = self.split.where(F.col("split") == "test").select("loan_id")
        return self.features.join(test, "loan_id")


class TableRun(FittedRun):
    """A run over a given clean loan table. If the table has a column ``split``
    ('train' or 'test'), it decides which loans train, and the preparation is
    learned from those alone."""

    def __init__(self, loans: DataFrame, forest_trees: int = MO.FOREST_TREES, forest_depth: int = MO.FOREST_DEPTH,
                 seed: int = SA.SEED, fit_rows_per_class: int = MO.FIT_ROWS_PER_CLASS):
        super().__init__(loans.sparkSession, "", forest_trees, forest_depth, None, seed, fit_rows_per_class)
        self.given = loans
        self.is_split = "split" in loans.columns

    @cached_property
    def loans(self) -> DataFrame:
        return materialize(self.given, "clean-loans")

    @cached_property
    def prep(self) -> FE.Preparation:
        learned = self.loans.where("split = 'train'") if self.is_split else self.loans
        prep = FE.fit_preparation(learned)
        prep.save(self.spark, self.folder + "/preparation")
        return prep

    @cached_property
    def features(self) -> DataFrame:
        return materialize(self.prep.transform(self.loans).drop("split"), "features")

    @cached_property
    def split(self) -> DataFrame:
        if not self.is_split:
            return super().split
        return materialize(SA.ranked_split(self.loans, seed=self.seed), "split")


_RUNS: dict = {}


def fitted_run(spark: SparkSession, data_dir: str, forest_trees: int = MO.FOREST_TREES,
               forest_depth: int = MO.FOREST_DEPTH, nrows: int | None = None,
               seed: int = SA.SEED, fit_rows_per_class: int = MO.FIT_ROWS_PER_CLASS) -> FittedRun:
    """The run for the exports as they are now, shared by the jobs of a session."""
    key = exports_key(spark, data_dir, forest_trees, forest_depth, nrows or None, seed, fit_rows_per_class)
    if key not in _RUNS:
        _RUNS[key] = FittedRun(spark, data_dir, forest_trees, forest_depth, nrows, seed, fit_rows_per_class)
    return _RUNS[key]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_run(spark, data_dir).split.select("loan_id", "loan_status", "split")


def upsample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.upsample_minority(fitted_run(spark, data_dir).split)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table z-scored with its own means and population
    deviations; the fitted scaler is saved for other rows."""
    run = fitted_run(spark, data_dir)
    scaler = MO.PopulationScaler.fit(run.features)
    scaler.save(spark, output_dir(spark, "models/scaler_all_loans"))
    return scaler.transform(run.features).select("loan_id", *FE.FEATURES, "loan_status")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression fitted on every loan's
    standardised features (C = 0.5), or on a bounded sample of each class
    (``FIT_ROWS_PER_CLASS``); the model is saved."""
    run = fitted_run(spark, data_dir)
    rows = SA.bounded_rows(run.features, run.fit_rows_per_class, seed=run.seed)
    if rows is not run.features:
        rows = materialize(rows, "fitted-loans")
    model = MO.train_logistic(MO.PopulationScaler.fit(run.features).transform(rows))
    model.write().save(output_dir(spark, "models/logistic_all_loans"))
    return spark.createDataFrame(MO.logistic_coefficients(model), "term string, coefficient double")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fitted_run(spark, data_dir)
    scored = MO.predict(run.forest, run.test_rows())
    return scored.select("loan_id", F.col("loan_status").alias("actual_default"), "default_prob")


def predict_default(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fitted_run(spark, data_dir)
    scored = MO.predict(run.logistic, run.scaler.transform(run.test_rows()))
    return scored.select("loan_id", "default_prob", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fitted_run(spark, data_dir)
    return spark.createDataFrame(MO.feature_importance(run.forest),
                                 "rank int, feature string, importance double")


def test_predictions(run: FittedRun) -> DataFrame:
    """model, loan_id, label and score of both models on the test loans."""
    test = run.test_rows()
    lr = MO.predict(run.logistic, run.scaler.transform(test)).select(
        F.lit(LOGISTIC).alias("model"), "loan_id", F.col("loan_status").alias("label"),
        F.col("default_prob").alias("score"))
    rf = MO.predict(run.forest, test).select(
        F.lit(FOREST).alias("model"), "loan_id", F.col("loan_status").alias("label"),
        F.col("default_prob").alias("score"))
    return lr.unionByName(rf)


def model_quality(run: FittedRun) -> DataFrame:
    """AUC and average precision of both models on the test loans of a run."""
    preds = materialize(test_predictions(run), "test-predictions")
    auc = EV.roc_auc(preds, group_col="model")
    ap = EV.average_precision(preds, group_col="model")
    return auc.join(ap, "model").select(
        "model", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "roc_auc", "average_precision")


def train_and_evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality of both models on the unbalanced test loans."""
    return model_quality(fitted_run(spark, data_dir))


def fit_feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians and codes learned from the training loans only, applied to
    every loan; the fitted preparation is saved."""
    run = fitted_run(spark, data_dir)
    # Fitting reads the loans many times; the join is made once.
    labelled = materialize(run.loans.join(run.split.select("loan_id", "split"), "loan_id"), "split-loans")
    prep = FE.fit_preparation(labelled.where(F.col("split") == "train"))
    prep.save(spark, output_dir(spark, "models/preparation_train_only"))
    return prep.transform(labelled).select("loan_id", "split", *FE.FEATURES)


def walk_forward_validation(spark: SparkSession, data_dir: str, first_test_year: int = 2016,
                            forest_trees: int = MO.FOREST_TREES) -> DataFrame:
    """Both models tested on each issue year from ``first_test_year`` on, after
    training on the loans issued before it. Everything is fitted anew for each
    year. Without both classes on either side there is nothing to measure, and
    the two metrics are NULL."""
    loans = materialize(clean_loans(read_exports(spark, data_dir), extra={"issue_year": issue_year_expr()})
                        .where("issue_year is not null"), "loans-by-year")
    by_year = {r["issue_year"]: (r["n"], r["bad"]) for r in loans.groupBy("issue_year").agg(
        F.count("*").alias("n"), F.sum("loan_status").alias("bad")).collect()}
    rows = []
    for year in sorted(y for y in by_year if y >= first_test_year):
        n_test, bad_test = by_year[year]
        n_train, bad_train = (sum(v[i] for y, v in by_year.items() if y < year) for i in (0, 1))
        quality = {}
        if 0 < bad_test < n_test and 0 < bad_train < n_train:
            side = F.when(F.col("issue_year") < year, "train").otherwise("test")
            run = TableRun(loans.where(F.col("issue_year") <= year).withColumn("split", side), forest_trees)
            quality = {r["model"]: r for r in model_quality(run).collect()}
        for model in (LOGISTIC, FOREST):
            found = quality.get(model)
            rows.append((year, model, n_train, n_test, bad_test / n_test,
                         found and found["roc_auc"], found and found["average_precision"]))
    return spark.createDataFrame(rows, "test_year int, model string, n_train bigint, n_test bigint, "
                                       "default_rate double, roc_auc double, average_precision double")


def score_with_saved_run(spark: SparkSession, folder: str, loans: DataFrame) -> DataFrame:
    """``loan_id`` and ``default_prob`` of loans in the clean form, from the
    preparation and the forest that a run saved in ``folder``; nothing is fitted."""
    prep = FE.Preparation.load(spark, folder + "/preparation")
    forest = Forest.load(spark, folder + "/forest")
    return MO.predict(forest, prep.transform(loans)).select("loan_id", "default_prob")


def price_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability, tier and expected loss of the loans still being
    repaid, scored with the saved run of the resolved ones."""
    run = fitted_run(spark, data_dir)
    run.save_scorer()
    status = trim_ws("loan_status")
    latest = latest_clean_rows(read_exports(spark, data_dir), extra={"open": status.isin(list(OPEN_STATUSES))})
    loans = materialize(conform_schema(latest.where("open")), "open-loans")
    scored = score_with_saved_run(spark, run.folder, loans).join(loans.select("loan_id", "loan_amnt"), "loan_id")
    return scored.select("loan_id", "loan_amnt", "default_prob", risk_tier().alias("risk_tier"),
                         expected_loss().alias("EL"))
