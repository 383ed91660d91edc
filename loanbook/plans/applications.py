"""Application jobs: clean the application feed, report arrival delays,
and score applications with the model fitted on the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import applications as AP
from loanbook.operators import models as MO
from loanbook.operators import monitoring as MN
from loanbook.operators import scoring as SC
from loanbook.plans.ingest import clean_loan_table
from loanbook.plans.modeling import fitted_run
from loanbook.plans.portfolio import approval_cutoff
from loanbook.sources.tables import read_applications


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.clean_applications(read_applications(spark, data_dir))


def late_application_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.late_application_report(read_applications(spark, data_dir))


def score_application_frame(spark: SparkSession, data_dir: str, apps: DataFrame) -> DataFrame:
    """PD and tier for application rows, prepared exactly like clean loans
    with the fitted medians and codes, scored by the fitted forest."""
    run = fitted_run(spark, data_dir)
    prepared = run.prep.transform(AP.scoring_input(apps))
    scored = MO.predict(run.forest, prepared)
    return scored.select("app_id", "default_prob", SC.risk_tier().alias("risk_tier"))


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_application_frame(spark, data_dir, read_applications(spark, data_dir))


def application_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_applications(spark, data_dir)
    scored = score_application_frame(spark, data_dir, apps)
    when = AP.latest_versions(apps, fields=()).select("app_id", "received_at")
    return AP.tier_mix_by_week(scored.join(when, "app_id")).orderBy("week_start", "risk_tier")


def application_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and amounts approved and declined per week and channel, at
    the most profitable cutoff of the loan book."""
    scored = clean_applications(spark, data_dir).join(score_applications(spark, data_dir), "app_id", "left")
    return MN.decision_summary(scored, approval_cutoff(spark, data_dir))


def application_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far applications have moved from the loans the models learned from."""
    return MN.feature_drift(clean_loan_table(spark, data_dir), clean_applications(spark, data_dir))
