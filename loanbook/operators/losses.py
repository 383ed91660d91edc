"""How far a portfolio's loss can rise when many loans default together.

All loans share one economic factor, and each has a factor of its own. Given
the shared factor, defaults are independent, so the loss of many loans is close
to a normal variable whose mean and variance are sums over loans. Spark adds
those sums up by default probability, in groups so narrow that the loans of one
group count as equal; what is left is one integral over the shared factor."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.portfolio import RECOVERY_RATE

#: How strongly loans depend on the shared factor.
CORRELATION = 0.15
CONFIDENCES = (0.5, 0.95, 0.99, 0.999)
LOSS_SCHEMA = "confidence double, loss double, loss_share double, expected_loss double"

_below = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)), otypes=[float])


def loss_distribution(loans: DataFrame, pd_col: str = "default_prob", amount: str = "loan_amnt",
                      correlation: float = CORRELATION, recovery_rate: float = RECOVERY_RATE) -> DataFrame:
    """One row for each confidence: the loss that is not exceeded with that
    probability, its share of all amounts, and the loss expected on average.

    Loans without a probability or an amount are left out. Without any loan the
    losses are 0 and the share is NULL. The loss given the shared factor is taken
    as normal, which suits portfolios of some hundred loans or more."""
    p, lost = F.col(pd_col), (1 - recovery_rate) * F.col(amount)
    known = loans.where(p.isNotNull() & ~F.isnan(p) & F.col(amount).isNotNull() & ~F.isnan(F.col(amount).cast("double")))
    # Steps of a hundredth in log-odds; NULL for loans that default never or always.
    step = F.when((p > 0) & (p < 1), F.round(F.ln(p) - F.ln(1 - p), 2))
    groups = known.groupBy(step.alias("step"), (p >= 1).alias("always")).agg(
        F.sum(F.col(amount)).alias("amount"), F.sum(lost).alias("lost"), F.sum(lost * lost).alias("squares"),
        F.sum(p * lost).alias("expected")).collect()
    total, expected = (math.fsum(g[c] for g in groups) for c in ("amount", "expected"))
    certain = math.fsum(g["lost"] for g in groups if g["always"])
    open_groups = [g for g in groups if g["step"] is not None and g["lost"] > 0]
    losses = [certain + x for x in _quantiles(open_groups, correlation)]
    return loans.sparkSession.createDataFrame(
        [(c, x, x / total if total else None, expected) for c, x in zip(CONFIDENCES, losses)], LOSS_SCHEMA)


def _quantiles(groups: list, correlation: float) -> list[float]:
    """Loss of loans that may default, at each confidence."""
    if not groups:
        return [0.0] * len(CONFIDENCES)
    lost, squares = (np.array([g[c] for g in groups]) for c in ("lost", "squares"))
    limits = np.array([NormalDist().inv_cdf(min(max(g["expected"] / g["lost"], 1e-300), 1 - 1e-16)) for g in groups])
    coarse, factor = np.linspace(-8, 8, 161), np.linspace(-8, 8, 8001)
    chance = _below((limits - math.sqrt(correlation) * coarse[:, None]) / math.sqrt(1 - correlation))
    mean = np.interp(factor, coarse, chance @ lost)
    deviation = np.sqrt(np.interp(factor, coarse, (chance * (1 - chance)) @ squares)) + 1e-12 * lost.sum()
    weight = np.exp(-factor ** 2 / 2)
    weight /= weight.sum()
    found = []
    for confidence in CONFIDENCES:
        low, high = 0.0, float(lost.sum())
        for _ in range(40):
            middle = (low + high) / 2
            enough = weight @ _below((middle - mean) / deviation) >= confidence
            low, high = (low, middle) if enough else (middle, high)
        found.append(high)
    return found
