"""Running totals over an order, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.storage import run_folder


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a folder of its own on the shared file system, and read back.

    Cuts the lineage: a lost executor costs only the tasks it was running.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_total_before(df: DataFrame, group: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the group's earlier rows as ``name``.

    The rows are range-partitioned by group and order. The sums of whole
    partitions give each partition its offset, and only the rows of one
    partition are summed one by one. ``order`` should tell rows apart; equal rows
    take any order. Group columns must not be null; without any, all rows are one group.
    """
    spark = df.sparkSession
    value_name, part = f"{name}_value", f"{name}_part"
    ranged = df.withColumn(value_name, value.cast("long")).repartitionByRange(*group, *order)
    rows = staged(ranged.withColumn(part, F.spark_partition_id()), "ordering")
    earlier_parts = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy(*group, part)
        .agg(F.sum(value_name).alias(f"{name}_sum"))
        .select(*group, part, F.coalesce(F.sum(f"{name}_sum").over(earlier_parts), F.lit(0)).alias(f"{name}_offset"))
    )
    earlier_rows = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value_name).over(earlier_rows), F.lit(0))
    joined = rows.withColumn(name, before).join(parts, [*group, part])
    return joined.select(*df.columns, (F.col(name) + F.col(f"{name}_offset")).alias(name))
