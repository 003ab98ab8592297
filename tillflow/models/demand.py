"""Hourly demand forecast: each category's recent level, multiplied by weekly seasonality.

Seasonality is pooled across categories because the hourly sales of one category are too noisy.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import HOUR, period_start_from_index, period_index
from tillflow.models.evaluation import HOLDOUT_START, record_model_metrics
from tillflow.operators.orders import first_orders, item_lines, prune_item_fields
from tillflow.sources.datasets import load_tables
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import FolderStore

HORIZON_HOURS = 144

_DAY_HOURS = 24
_WEEK_HOURS = 168
# Exponential decay for a category's level: an observation's weight halves every week.
_HALF_LIFE_HOURS = _WEEK_HOURS


def aggregate_hourly_units(orders: DataFrame) -> DataFrame:
    """Deduplicate orders and sum the ``units`` sold per ``category`` and epoch ``hour``."""
    valid_orders = prune_item_fields(orders, "category", "quantity").filter(
        all_not_null("order_timestamp")
    )
    hour = period_index("order_timestamp", HOUR).alias("hour")
    line_items = item_lines(
        first_orders(valid_orders, "order_timestamp", "items"), hour
    )
    return line_items.groupBy("category", "hour").agg(
        sum_or_zero("quantity").alias("units")
    )


def forecast_units(
    history: DataFrame,
    categories: DataFrame,
    first_hour: int,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Return ``forecast_units`` per category and hour for ``horizon_hours`` from ``first_hour``."""
    hour_of_week = F.pmod("hour", F.lit(_WEEK_HOURS)).cast("int")
    weight = F.pow(0.5, (first_hour - F.col("hour")) / _HALF_LIFE_HOURS)
    # Treat days without sales as closed. On other days, include every hour, even with zero sales.
    day_start = F.col("hour") - F.pmod("hour", F.lit(_DAY_HOURS))
    open_hours = (
        history.select(day_start.alias("midnight"))
        .distinct()
        .select(
            F.explode(F.sequence("midnight", F.col("midnight") + _DAY_HOURS - 1)).alias(
                "hour"
            )
        )
        .filter(F.col("hour") < first_hour)
        .withColumn("weight", weight)
    )
    slot_totals = (
        history.unionByName(open_hours, allowMissingColumns=True)
        .groupBy(hour_of_week.alias("slot"))
        .agg(
            sum_or_zero("units").alias("units"),
            F.count("weight").alias("hours"),
            F.sum("weight").alias("weight"),
        )
        .take(_WEEK_HOURS)
    )
    seasonality = _compute_weekly_seasonality(slot_totals)
    exposure = sum(row.weight * seasonality[row.slot] for row in slot_totals)
    levels = history.groupBy("category").agg(
        F.try_divide(F.sum(weight * F.col("units")), F.lit(float(exposure))).alias(
            "level"
        )
    )
    forecast_hours = F.sequence(
        F.lit(first_hour).cast("long"), F.lit(first_hour + horizon_hours - 1)
    )
    expected_units = F.greatest(
        F.col("level") * F.lit(seasonality)[hour_of_week], F.lit(0.0)
    )
    return (
        categories.join(levels, "category", "left")
        .withColumn("hour", F.explode(forecast_hours))
        .select("category", "hour", expected_units.alias("forecast_units"))
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = HOLDOUT_START,
) -> DataFrame:
    """Forecast hourly units per catalog category for six days from ``cut`` and join the actuals."""
    store = FolderStore.in_work_dir(spark, work_dir)
    orders, catalog = load_tables(spark, data_dir, "lake_orders", "product_catalog")
    first_hour = int(cut.timestamp() // HOUR.total_seconds())
    hourly_units = materialize(aggregate_hourly_units(orders))
    history = hourly_units.filter(F.col("hour") < first_hour)
    forecast = forecast_units(
        history, catalog.select("category").distinct(), first_hour
    )
    forecast_vs_actual = forecast.join(
        hourly_units, ["category", "hour"], "left"
    ).select(
        "category",
        period_start_from_index(F.col("hour"), HOUR).alias("window_start"),
        F.coalesce("units", F.lit(0)).alias("actual_units"),
        "forecast_units",
    )
    published = store.publish("category_demand_forecast", forecast_vs_actual)
    metrics = published.selectExpr(
        "avg(abs(forecast_units - actual_units)) AS mean_absolute_error",
        "avg(forecast_units - actual_units) AS mean_error",
    )
    record_model_metrics(store, "category_demand", metrics)
    return published


def _compute_weekly_seasonality(slot_totals: list[Row]) -> list[float]:
    """Return the seasonal index per hour of the week: hour-of-day factor times weekday factor."""

    def compute_rate(rows: list[Row]) -> float:
        return max(sum(row.units for row in rows), 0) / sum(row.hours for row in rows)

    def compute_factor(slot: int, group_key: Callable[[int], int]) -> float:
        group_rows = [
            row for row in slot_totals if group_key(row.slot) == group_key(slot)
        ]
        return (
            compute_rate(group_rows) / overall_rate
            if group_rows and overall_rate
            else 1.0
        )

    overall_rate = compute_rate(slot_totals) if slot_totals else 0.0
    return [
        compute_factor(slot, lambda hour: hour % _DAY_HOURS)
        * compute_factor(slot, lambda hour: hour // _DAY_HOURS)
        for slot in range(_WEEK_HOURS)
    ]
