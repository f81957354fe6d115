"""The history of each order's city across repeated loads of the orders lookup.

Every load replaces the one before, so the history keeps each city with the dates between which the loads
named it. A load compares itself with the rows that are valid so far only, and writes one new folder: rows that
it ends, and all rows that are valid from then on. A log names the folders of finished loads; what a stopped load leaves
behind isn't in it and is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = "orderId long, cityCode string, valid_from date, valid_to date"
LOG = "loaded_on date, folder string"


def _log(spark: SparkSession, path: str) -> list:
    """The finished loads, oldest first."""
    spark.createDataFrame([], LOG).write.mode("append").parquet(f"{path}/log")
    return spark.read.schema(LOG).parquet(f"{path}/log").orderBy("loaded_on").collect()


def _rows(spark: SparkSession, path: str, folders: list[str], valid: bool) -> DataFrame:
    """Rows of some loads: those still valid after them, or those they ended."""
    if not folders:
        return spark.createDataFrame([], ROWS)
    stored = spark.read.schema(f"{ROWS}, load string, valid boolean").option("basePath", f"{path}/loads").parquet(*[f"{path}/loads/{name}" for name in folders])
    return stored.where(F.col("valid") == valid).drop("load", "valid")


def apply_load(lookup: DataFrame, loaded_on: dt.date, path: str) -> bool:
    """Add a load of (orderId, cityCode), one row per order, to the history at ``path``; returns whether it was new.

    Loads come in the order of their dates. The latest date again changes nothing; an earlier one is refused.
    """
    spark = lookup.sparkSession
    done = _log(spark, path)
    if done and loaded_on <= done[-1].loaded_on:
        if loaded_on < done[-1].loaded_on:
            raise ValueError(f"a load of {done[-1].loaded_on} is in the history already")
        return False
    before = _rows(spark, path, [done[-1].folder] if done else [], True).select("orderId", F.struct("cityCode", "valid_from").alias("old"))
    after = lookup.select("orderId", F.struct("cityCode").alias("new"))
    today, known, named = F.lit(loaded_on), F.col("old").isNotNull(), F.col("new").isNotNull()
    same = known & named & F.col("old.cityCode").eqNullSafe(F.col("new.cityCode"))
    never = F.lit(None).cast("date")
    ended = F.struct("old.cityCode", "old.valid_from", today.alias("valid_to"), F.lit(False).alias("valid"))
    going_on = F.struct("new.cityCode", F.when(same, F.col("old.valid_from")).otherwise(today).alias("valid_from"), never.alias("valid_to"), F.lit(True).alias("valid"))
    rows = F.array_compact(F.array(F.when(known & ~same, ended), F.when(named, going_on)))
    folder = f"load={uuid.uuid4().hex}"
    before.join(after, "orderId", "full").select("orderId", F.inline(rows)).write.partitionBy("valid").parquet(f"{path}/loads/{folder}")
    spark.createDataFrame([(loaded_on, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return True


def orders_history(spark: SparkSession, path: str) -> DataFrame:
    """Every city of every order: valid from its first load to the first load without it (NULL if there is none)."""
    folders = [load.folder for load in _log(spark, path)]
    return _rows(spark, path, folders, False).unionByName(_rows(spark, path, folders[-1:], True))


def orders_as_of(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """The orders lookup as it stood on ``day``."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return orders_history(spark, path).where(valid).select("orderId", "cityCode")
