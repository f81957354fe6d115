"""Learned and forecast views of conversations.

``resolution_prediction`` fits a logistic regression (Spark ML) on per-order
conversation features and scores held-out orders with a resolution
probability. ``first_response_forecast`` projects each city's daily median
first response delay a week ahead from the same weekday of recent weeks.
Both run as distributed Spark jobs; no rows go to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_agent_messages",
    "log_customer_messages",
    "answered",
    "log_delay",
    "customer_first",
    "log_duration",
    "priority",
    "known_order",
    "start_hour",
]


def conversation_features(per_order: DataFrame) -> DataFrame:
    """Numeric features of per-order summary rows (never the label)."""
    delay = F.col("first_response_time_delay_seconds")
    duration = F.timestamp_diff("SECOND", F.col("conversation_started_at"), F.col("last_message_time"))
    return per_order.select(
        "order_id",
        "resolved",
        F.log1p("num_messages_agent").alias("log_agent_messages"),
        F.log1p("num_messages_customer").alias("log_customer_messages"),
        delay.isNotNull().cast("double").alias("answered"),
        F.coalesce(F.log1p(F.greatest(delay, F.lit(0))), F.lit(0.0)).alias("log_delay"),
        (F.col("first_message_by") == "customer").cast("double").alias("customer_first"),
        F.coalesce(F.log1p(F.greatest(duration, F.lit(0))), F.lit(0.0)).alias("log_duration"),
        F.coalesce((F.col("last_message_order_stage") == "1").cast("double"), F.lit(0.0)).alias("priority"),
        F.col("last_message_order_stage").isNotNull().cast("double").alias("known_order"),
        F.coalesce(F.hour("conversation_started_at").cast("double") / 23.0, F.lit(0.0)).alias("start_hour"),
    )


def holdout(order_id: Column) -> Column:
    """True for the scored share of orders: ids divisible by 5."""
    return F.pmod(order_id, F.lit(5)) == 0


def resolution_prediction(per_order: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Resolution probability of each held-out order, from a model trained on the others."""
    rows = conversation_features(per_order.where(F.col("order_id").isNotNull()))
    train = rows.where(~holdout(F.col("order_id"))).withColumn("label", F.col("resolved").cast("double"))
    scored = rows.where(holdout(F.col("order_id")))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(regParam=reg_param, maxIter=50, standardization=True),
        ]
    ).fit(train)
    return model.transform(scored).select(
        "order_id", vector_to_array("probability").getItem(1).alias("p_resolved")
    )


def daily_city_medians(per_order: DataFrame) -> DataFrame:
    """Lower median first response delay per (city, UTC day) of answered orders."""
    answered = per_order.where(
        F.col("order_id").isNotNull() & F.col("first_response_time_delay_seconds").isNotNull()
    )
    return answered.groupBy("city_code", F.to_date("conversation_started_at").alias("day")).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY first_response_time_delay_seconds)").alias(
            "median_delay_seconds"
        ),
        F.count(F.lit(1)).alias("answered"),
    )


def first_response_forecast(per_order: DataFrame, horizon_days: int = 7, weeks: int = 4) -> DataFrame:
    """Next ``horizon_days`` days' median first response delay per city.

    Cities are the per-order summary's (one per order). Each forecast day takes the mean of the city's daily medians on the same
    weekday over the last ``weeks`` weeks that have data. Every daily median
    is sent forward to the forecast days it informs (day + 7k), so the
    forecast is one grouped mean with no pairing of cities and days.
    """
    medians = daily_city_medians(per_order)
    last_day = medians.select(F.max("day")).scalar()
    ahead = medians.select(
        "city_code",
        "median_delay_seconds",
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"),
        "day",
    ).withColumn("forecast_day", F.date_add("day", F.col("k") * 7))
    return (
        ahead.where(
            (F.col("forecast_day") > last_day) & (F.col("forecast_day") <= F.date_add(last_day, horizon_days))
        )
        .groupBy("city_code", "forecast_day")
        .agg(
            F.avg("median_delay_seconds").alias("forecast_median_seconds"),
            F.count(F.lit(1)).alias("weeks_used"),
        )
    )
