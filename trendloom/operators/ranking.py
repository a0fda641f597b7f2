"""Ranking and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEADERBOARD_SIZE = 10


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group.

    Each group is sorted by a single task, so use this for groups of bounded size, such as a batch,
    categories or model slots. Use :class:`~trendloom.operators.ordering.Ordering` for large groups.
    """
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top_k(
    df: DataFrame,
    order: Sequence[Column | str],
    k: int = LEADERBOARD_SIZE,
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each ``by`` group, numbered from 1.

    Each task keeps at most ``k`` rows per group before the shuffle, so groups can be any size.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    return with_row_number(df, order, by, name).filter(F.col(name) <= k)
