"""Choosing rows by keys that may be NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matching(rows: DataFrame, others: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``keys`` are among ``others``, or with ``left_anti`` the rest; NULL equals NULL."""
    a, b = rows.alias("a"), others.alias("b")
    return a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], how)
