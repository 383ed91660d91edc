"""Quantiles of the portfolio's loss against simulated portfolios. All loans are
made up for the tests."""

from statistics import NormalDist

import numpy as np
import pytest

from loanbook.operators.losses import CONFIDENCES, loss_distribution
from loanbook.plans import portfolio

SCHEMA = "default_prob double, loan_amnt double"


def test_quantiles_equal_simulation(spark):
    kinds = [(0.02, 9000.0, 300), (0.15, 12000.0, 250), (0.4, 5000.0, 200), (1.0, 1000.0, 3), (0.0, 70000.0, 2)]
    rows = [(p, amount) for p, amount, n in kinds for _ in range(n)]
    odd = [(None, 5.0), (float("nan"), 5.0), (0.5, None), (0.5, float("nan"))]
    got = loss_distribution(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    rng = np.random.default_rng(7)
    shared, loss = rng.standard_normal(400_000), np.full(400_000, 0.6 * 3000)
    below = np.vectorize(NormalDist().cdf)
    for p, amount, n in kinds[:3]:
        chance = below((NormalDist().inv_cdf(p) - np.sqrt(0.15) * shared) / np.sqrt(0.85))
        loss += 0.6 * amount * rng.binomial(n, chance)
    total = sum(amount for _, amount in rows)
    assert [r.confidence for r in got] == list(CONFIDENCES)
    for row, simulated in zip(got, np.quantile(loss, CONFIDENCES)):
        assert row.loss == pytest.approx(simulated, rel=0.02)
        assert row.loss_share == pytest.approx(row.loss / total)
        assert row.expected_loss == pytest.approx(sum(0.6 * p * amount for p, amount in rows))


def test_without_loans_and_with_certain_defaults(spark):
    empty = loss_distribution(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r)[1:] for r in empty] == [(0.0, None, 0.0)] * 4
    certain = loss_distribution(spark.createDataFrame([(1.0, 100.0), (0.0, 100.0)], SCHEMA)).collect()
    assert [tuple(r)[1:] for r in certain] == [(60.0, 0.3, 60.0)] * 4


def test_job_agrees_with_calibrated_portfolio(spark, sf0001):
    priced = portfolio.calibrate_scored_portfolio(spark, sf0001).where("EL is not null and not isnan(EL)")
    rows = portfolio.portfolio_loss_distribution(spark, sf0001).collect()
    assert rows[0].expected_loss == pytest.approx(sum(r.EL for r in priced.collect()))
    assert [r.loss for r in rows] == sorted(r.loss for r in rows)
    assert 0 < rows[0].loss_share < rows[-1].loss_share < 0.6
