"""Top-k reports. Each task keeps only its local top k rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per ``by`` group in sort order, with a one-based ``position``."""
    if not by:
        top_rows = df.orderBy(*order_by).limit(k).coalesce(1)
        return top_rows.withColumn(
            "position", (F.monotonically_increasing_id() + 1).cast("int")
        )
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
