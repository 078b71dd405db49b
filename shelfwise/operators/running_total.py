"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    rows: DataFrame, group: list[str], bucket: str, order: list[str], value: str, name: str
) -> DataFrame:
    """Adds `name`: the sum of `value` over the rows of the same group that come before.

    A group is ordered by `bucket`, then `order`, which must settle every tie.  A window over
    the group alone would put it into one task; here only its bucket sums meet in one task,
    and the rows of a bucket in another, so buckets of bounded size bound every task.  None of
    the columns named in `group` and `bucket` may be null."""
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        within.join(starts, keys)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_start", "_within")
    )
