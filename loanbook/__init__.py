"""loanbook: credit-risk analytics for loan portfolios on Spark.

The package turns raw loan exports into a clean loan table, profiles it,
prepares model features, trains and evaluates default classifiers with
Spark MLlib, prices every loan (probability of default, risk tier, expected
loss, revenue) and finds the most profitable approval cutoff.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; the jobs in :mod:`loanbook.plans` wire them to the
input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
