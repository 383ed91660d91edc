"""Labelled rows for fitting classifiers."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each row: the CRC-32 of its id, written in decimal,
    modulo ``folds``. A NULL id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def fold_of(doc_id: int | None, folds: int) -> int:
    """:func:`fold` for one id."""
    return 0 if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


def labelled_ids(labels: DataFrame, label_col: str, keep: Column | None = None, id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of every labelled id. Repeated ids count
    once and are positive if any of their rows is; rows without an id or a label
    are left out."""
    rows = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    if keep is not None:
        rows = rows.where(keep)
    return rows.groupBy(F.col(id_col).cast("bigint").alias("doc_id")) \
        .agg((F.max(F.col(label_col)) > 0).cast("int").alias("label"))


def labelled_sample(labels: DataFrame, label_col: str, most: int, keep: Column | None = None,
                    id_col: str = "doc_id") -> DataFrame:
    """:func:`labelled_ids`, but at most about ``most`` of them, chosen by a hash
    of the id."""
    rows = labelled_ids(labels, label_col, keep, id_col)
    total = rows.count()
    if total <= most:
        return rows
    chance = F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(chance < most / total)
