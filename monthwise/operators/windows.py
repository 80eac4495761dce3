"""Row-counting window operators over monthly rows.

Every frame counts rows of the entity ordered by month, not calendar months: a
month without data is skipped.  All windows over one partition and order are
emitted in one ``select`` so Catalyst plans a single sort and Window node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from monthwise.functions import compound_factor, compounded_rate, percent_change, round_decimal


def _window(keys: list[str], order: str = "month") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def with_changes(df: DataFrame, keys: list[str], changes: dict[str, tuple[str, int]]) -> DataFrame:
    """Add percent-change columns: ``{name: (column, periods)}``.

    Each base is looked up once with ``lag`` and then reused by the change
    expression, so the Window node evaluates one lag per change.
    """
    w = _window(keys)
    bases = df.select("*", *[F.lag(F.col(c), n).over(w).alias(f"_base_{name}") for name, (c, n) in changes.items()])
    return bases.select(*df.columns,
                        *[percent_change(F.col(c), F.col(f"_base_{name}")).alias(name)
                          for name, (c, n) in changes.items()])


def moving_average(x: str, periods: int, keys: list[str], scale: int, order: str = "month"):
    """Mean of the non-null ``x`` over this row and the ``periods - 1`` before.

    Partial frames at the start count; NULL only when the whole frame is NULL.
    The mean is exact (DECIMAL) before rounding half away from zero.
    """
    frame = _window(keys, order).rowsBetween(-(periods - 1), 0)
    return round_decimal(F.avg(F.col(x)).over(frame), scale)


def with_moving_averages(df: DataFrame, keys: list[str], spec: dict[str, tuple[str, int, int]]) -> DataFrame:
    """Add moving averages: ``{name: (column, periods, scale)}``."""
    return df.select("*", *[moving_average(c, n, keys, s).alias(name) for name, (c, n, s) in spec.items()])


def trailing_compounded(df: DataFrame, keys: list[str], rate: str, name: str, periods: int = 12) -> DataFrame:
    """Compounded rate over this row and the ``periods - 1`` rows before it.

    NULL until ``periods`` known rates are in the frame.
    """
    frame = _window(keys).rowsBetween(-(periods - 1), 0)
    factor = compound_factor(F.col(rate), rate)
    return df.withColumn(
        name, F.when(F.count(F.col(rate)).over(frame) == periods, compounded_rate(F.product(factor).over(frame)))
    )


def forward_compounded(df: DataFrame, keys: list[str], rate: str, name: str, periods: int = 12) -> DataFrame:
    """Compounded rate over the next ``periods`` rows, excluding this one.

    NULL while the horizon is open (fewer than ``periods`` later rows).  At any
    row it equals the trailing rate ``periods`` rows later.
    """
    frame = _window(keys).rowsBetween(1, periods)
    factor = compound_factor(F.col(rate), rate)
    return df.withColumn(
        name, F.when(F.count(F.col(rate)).over(frame) == periods, compounded_rate(F.product(factor).over(frame)))
    )


def year_to_date_compounded(df: DataFrame, keys: list[str], rate: str, name: str,
                            count_name: str = "months_in_ytd") -> DataFrame:
    """Compounded rate from January up to and including this month.

    ``count_name`` holds the rows in the frame; the rate is NULL when any rate
    of the frame is NULL.
    """
    frame = (Window.partitionBy(*keys, F.year("month")).orderBy("month")
             .rowsBetween(Window.unboundedPreceding, 0))
    factor = compound_factor(F.col(rate), rate)
    rows = F.count(F.lit(1)).over(frame)
    return df.select(
        "*",
        rows.cast("int").alias(count_name),
        F.when(F.count(F.col(rate)).over(frame) == rows, compounded_rate(F.product(factor).over(frame))).alias(name),
    )


def latest_rows(df: DataFrame, keys: list[str], n: int, rank_name: str = "rank_recent",
                order: str = "month") -> DataFrame:
    """The ``n`` latest rows of each entity, ranked 1 for the latest.

    This is a top-n report: the limit is the feature.  Spark plans it with a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
