"""Cheap approximate answers and repeatable samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both merge
map-side, so cost is one pass and a tiny shuffle. Heavy hitters are counted
exactly: per-agent counts pre-aggregate to one row per agent and task, which
is cheaper than any sketch merge and trivially within the error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.roles import is_agent

QUANTILES = (0.5, 0.9, 0.95, 0.99)


def approx_distinct_customers_daily(messages: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct customers per UTC day (HyperLogLog++, ``relative_sd`` error)."""
    return (
        messages.where(F.col("customerId").isNotNull() & F.col("messageSentTime").isNotNull())
        .groupBy(F.to_date("messageSentTime").alias("day"))
        .agg(F.approx_count_distinct("customerId", rsd=relative_sd).alias("customers_estimate"))
    )


def approx_first_response_quantiles(
    delays: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate delay quantiles; rank error at most 1/``accuracy`` of the row count."""
    delay = "first_response_time_delay_seconds"
    summary = delays.agg(F.percentile_approx(delay, list(quantiles), accuracy).alias("v"))
    return summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("v").alias("delay_seconds"))).alias("z")
    ).select(
        F.col("z.quantile").cast("double").alias("quantile"),
        F.col("z.delay_seconds").cast("int").alias("delay_seconds"),
    ).where(F.col("delay_seconds").isNotNull())


def heavy_hitter_agents(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Agents that sent at least ``share`` of all message rows, with their message count.

    Rows are counted per sending agent; the total is one more count, which reads no column.
    """
    least = share * raw.count()
    return (
        raw.where(is_agent())
        .groupBy("agentId")
        .agg(F.count(F.lit(1)).alias("est_messages"))
        .where(F.col("est_messages") >= least)
    )


def sample_fraction(key: F.Column, seed: int) -> F.Column:
    """A uniform number in [0, 1) decided by ``seed`` and ``key`` alone."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)


def conversation_audit_sample(raw: DataFrame, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable sample of orders (each kept with probability ``rate``) and their message counts.

    The keep decision hashes the seed and the order id, so it does not
    depend on partitioning, and it filters rows before the aggregation.
    """
    return (
        raw.where(F.col("orderId").isNotNull() & (sample_fraction(F.col("orderId"), seed) < rate))
        .groupBy("orderId")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
