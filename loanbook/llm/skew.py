"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than this part of all rows; fewer keys than its inverse can be.
FREQUENT = 1 / 1000


def join_by_key(rows: DataFrame, table: DataFrame, key: str, times: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to a table that has one row for each key, where
    ``times`` is the number of rows with that key and ``total`` that of all rows.
    Frequent keys, at most 1,000, are sent to every task, so that their rows stay
    where they are; the others meet by a shuffle. ``times`` is left out."""
    frequent = F.broadcast(table.where(F.col(times) > total * FREQUENT).drop(times))
    others = table.where(F.col(times) <= total * FREQUENT).drop(times)
    return rows.join(frequent, key).unionByName(rows.join(frequent.select(key), key, "left_anti").join(others, key))
