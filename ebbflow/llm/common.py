"""Helpers shared by the corpus operators: stored intermediate tables,
numbering rows within groups, and reading tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.session import work_root

#: Text separators used by every operator on words: space, tab to carriage return.
BLANKS = r"\x20\x09-\x0D"
#: Name of the column that keeps the task a stored row was written by.
SLICE = "_slice"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    values such as partition numbers stay fixed.
    """
    spark = df.sparkSession
    path = f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_slices(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, with the writing task's number in ``_slice``."""
    return stored(df.withColumn(SLICE, F.spark_partition_id()), name)


def numbered(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Numbers rows from 0 without gaps within each value of ``group``.

    ``df`` comes from ``stored_in_slices``. Rows are ordered only within their
    slice, and each slice starts where the ones before it end, so a group of
    any size is spread over as many tasks as wrote it.
    """
    ends = df.groupBy(group, SLICE).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(F.col(group).alias("_group"), F.col(SLICE).alias("_part"),
                         F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, SLICE).orderBy(*order)) - 1
    joined = df.withColumn("_inside", inside).join(
        starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col(SLICE) == F.col("_part")))
    return joined.withColumn(name, (F.col("_start") + F.col("_inside")).cast("long")).drop(
        "_group", "_part", "_start", "_inside", SLICE)
