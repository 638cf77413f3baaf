"""Select the latest or top-N rows per group.

Spark plans a row number filter with a small limit as a window group limit on both sides of the shuffle. Each task emits
at most ``n`` rows per group, so a hot group is never shuffled in full to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.operators.ordered import with_row_number

PAGE_SIZE = 10


def market_cap_order() -> list[Column]:
    """Return the listing sort order: market cap descending, nulls last, ties broken by symbol."""
    return [F.col("market_cap").desc_nulls_last(), F.col("symbol").asc()]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    return top_per_group(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1, "_recency"
    ).drop("_recency")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_column``."""
    # Spark applies the limit before the shuffle only up to this threshold; above it, a window would shuffle entire groups.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = with_row_number(df, keys, order_by, rank_column)
    return ranked.filter(F.col(rank_column) <= n).withColumn(
        rank_column, F.col(rank_column).cast("int")
    )


def top_assets_per_day(snapshots: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return each day's top ``n`` assets by market cap, with their ``cap_rank``."""
    return top_per_group(snapshots, ["inserted_at"], market_cap_order(), n, "cap_rank")


def listing_page(
    assets: DataFrame, page_no: int = 1, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the market listing. ``page_no`` is 1-based."""
    return (
        assets.orderBy(*market_cap_order())
        .offset((page_no - 1) * per_page)
        .limit(per_page)
    )
