"""Orderings, top-k, per-group limits and extremes.

Every ranking puts nulls last, whatever its direction, and takes explicit
tie-break columns so results never depend on physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderItem = Column | str


def asc(c: Column | str) -> Column:
    """Ascending, nulls last."""
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def desc(c: Column | str) -> Column:
    """Descending, nulls last."""
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def _order(order: Sequence[OrderItem]) -> list[Column]:
    return [asc(o) if isinstance(o, str) else o for o in order]


def sort_rows(df: DataFrame, order: Sequence[OrderItem]) -> DataFrame:
    """Total order on columns or expressions; bare names sort ascending with nulls last."""
    return df.orderBy(*_order(order))


def top_k(df: DataFrame, order: Sequence[OrderItem], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Sort and limit stay adjacent so Spark plans ``TakeOrderedAndProject``:
    each task keeps a local k-heap and only k rows per task reach the final merge.
    """
    return df.orderBy(*_order(order)).limit(k)


def best_row(df: DataFrame, order: Sequence[OrderItem]) -> DataFrame:
    """The single winning row as a one-row table (empty in, empty out)."""
    return top_k(df, order, 1)


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem], n: int, rank_col: str | None = None
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    Filtering directly on ``row_number() <= n`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so even a group holding a third of
    all rows sends at most ``n`` rows per map task to the final window.
    """
    rn = rank_col or "__rank"
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= n)
    return out if rank_col else out.drop(rn)


def extremes(
    df: DataFrame,
    measure: str,
    k: int,
    tie: Sequence[OrderItem] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Top ``k`` plus bottom ``k`` rows by ``measure`` (per group when ``keys`` is given).

    A row in both lists appears twice; rows with a null measure come only after
    every non-null one.
    """
    hi = [desc(measure), *tie]
    lo = [asc(measure), *tie]
    if keys:
        return first_n_per_group(df, keys, hi, k).unionByName(first_n_per_group(df, keys, lo, k))
    return top_k(df, hi, k).unionByName(top_k(df, lo, k))
