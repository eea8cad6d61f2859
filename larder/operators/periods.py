"""Period totals and period-over-period comparisons.

``period_totals`` sums a value per period; ``period_over_period`` puts the
previous present period and its total beside each period. "Previous" is the
previous row in period order within the same group, so a missing period is
skipped, not filled. The window runs over the aggregated totals (one row per
group and period), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def period_totals(df: DataFrame, period: str, value: str, *, by: tuple[str, ...] = (),
                  period_name: str = "year_game", total_name: str = "total_points") -> DataFrame:
    """``SUM(value) ... GROUP BY period``: nulls are skipped and an all-null group is null.

    The sum runs as a partial aggregate on each input partition and a final
    aggregate after the shuffle, so a hot period costs no more than a cold one.
    """
    keys = [*by, period]
    out = (df.groupBy(*keys)
             .agg(F.sum(value).alias(total_name))
             .withColumnRenamed(period, period_name))
    return out.orderBy(*[F.asc_nulls_last(k) for k in (*by, period_name)])


def period_totals_cte(spark: SparkSession, df: DataFrame, period: str, value: str,
                      period_name: str = "year_game",
                      total_name: str = "total_points") -> DataFrame:
    """The same totals written as a named intermediate result (``WITH ... AS``)."""
    return spark.sql(
        f"""
        WITH totals AS (
            SELECT `{period}` AS `{period_name}`, SUM(`{value}`) AS `{total_name}`
            FROM {{src}}
            GROUP BY `{period}`
        )
        SELECT `{period_name}`, `{total_name}` FROM totals
        ORDER BY `{period_name}` ASC NULLS LAST
        """,
        src=df,
    )


def period_over_period(df: DataFrame, period: str, value: str, *, by: tuple[str, ...] = (),
                       period_name: str = "year_game", total_name: str = "total_points",
                       prev_period_name: str = "prev_year",
                       prev_total_name: str = "prev_total") -> DataFrame:
    """Totals per period with ``LAG`` of the period and of the total beside each row."""
    totals = period_totals(df, period, value, by=by, period_name=period_name,
                           total_name=total_name)
    w = Window.partitionBy(*by).orderBy(F.col(period_name).asc_nulls_last())
    out = totals.select(
        *by, period_name, total_name,
        F.lag(period_name).over(w).alias(prev_period_name),
        F.lag(total_name).over(w).alias(prev_total_name),
    )
    return out.orderBy(*[F.asc_nulls_last(k) for k in (*by, period_name)])
