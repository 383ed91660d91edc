"""Jobs over the loan tables: each takes ``(spark, data_dir)`` and returns a
DataFrame, reading ``loan_exports``, ``loan_scores`` and ``loan_applications``
as Parquet from ``data_dir``."""


def forget_shared_tables() -> None:
    """Forget the clean table, fitted preparation, feature table and fitted
    models that jobs share within a session, for example after the input
    tables changed; the next job computes them again."""
    from loanbook.plans import features, ingest, modeling
    ingest._CLEAN.clear()
    features._PREP.clear()
    features._FEATURES.clear()
    modeling._RUNS.clear()
