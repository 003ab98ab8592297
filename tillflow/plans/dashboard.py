"""The live-sales dashboard: a best-seller chart and three KPI cards for the last 15 minutes.

The lookback is measured from ``as_of``, which defaults to the time of the latest sale.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import ratio_or_zero, sum_or_zero, round_to_cents
from tillflow.functions.times import add_duration
from tillflow.operators.ranking import NUM_TOP_ITEMS, revenue_sort_order, top
from tillflow.sources.datasets import load
from tillflow.storage.files import Location, generate_timestamped_name, resolve_work_dir
from tillflow.storage.scratch import materialize

RECENT_SALES_WINDOW = timedelta(minutes=15)


def filter_recent_sales(
    conversions: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = RECENT_SALES_WINDOW,
) -> DataFrame:
    """Return the line items sold strictly after ``as_of - lookback``."""
    if as_of is None:
        cutoff = conversions.agg(add_duration(F.max("order_time"), -lookback)).scalar()
    else:
        cutoff = add_duration(F.lit(as_of), -lookback)
    return conversions.filter(F.col("order_time") > cutoff)


def rank_best_sellers(sales: DataFrame, top_n: int = NUM_TOP_ITEMS) -> DataFrame:
    """Return the ``top_n`` items by revenue, ranked from 1."""
    item_totals = sales.groupBy("item").agg(
        F.count("*").alias("total_sales"), F.sum("price").alias("total_revenue")
    )
    ranked = top(item_totals, top_n, revenue_sort_order("total_revenue", "item"))
    return ranked.select("item_rank", *item_totals.columns)


def compute_sales_kpis(sales: DataFrame) -> DataFrame:
    """Return one row with the sales count, revenue and mean price, or zeros for empty input."""
    return sales.agg(
        F.count("*").alias("total_orders"),
        sum_or_zero("price").alias("total_revenue"),
        ratio_or_zero(F.sum("price"), F.count("price")).alias("avg_order_value"),
    )


def build_live_sales_payload(sales: DataFrame) -> DataFrame:
    """Return one row with the JSON ``payload`` the dashboard polls and the values it displays."""
    bar = F.struct(
        "item",
        F.col("total_sales").alias("sales"),
        F.col("total_revenue").alias("revenue"),
    )
    ranked_bars = F.sort_array(F.collect_list(F.struct("item_rank", bar.alias("bar"))))
    filled_sales = sales.withColumn("price", F.coalesce("price", F.lit(0.0)))
    chart = rank_best_sellers(filled_sales).agg(ranked_bars["bar"]).scalar()
    stats = F.struct(
        F.col("total_orders").alias("orders"),
        F.col("total_revenue").alias("revenue"),
        F.col("avg_order_value").alias("avg_order"),
    )
    payload = F.struct("chart", stats.alias("stats"))
    return (
        compute_sales_kpis(sales)
        .withColumn("chart", chart)
        .select(
            F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
            F.col("chart.item").alias("chart_items"),
            F.col("chart.sales").alias("chart_sales"),
            F.col("total_orders").alias("card_orders"),
            round_to_cents("total_revenue").alias("card_revenue"),
            round_to_cents("avg_order_value").alias("card_avg_order"),
        )
    )


def dashboard_top_items(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the chart data: the top five items by revenue in the last 15 minutes."""
    return rank_best_sellers(
        filter_recent_sales(load(spark, data_dir, "live_conversions"), as_of)
    )


def dashboard_sales_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the KPI card data: sales, revenue and average value in the last 15 minutes."""
    return compute_sales_kpis(
        filter_recent_sales(load(spark, data_dir, "live_conversions"), as_of)
    )


def dashboard_payload(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the JSON payload to ``live_sales/``, where the file that sorts last is the latest."""
    sales = filter_recent_sales(load(spark, data_dir, "live_conversions"), as_of)
    payload_df = materialize(build_live_sales_payload(sales))
    output_dir = Location(spark, f"{resolve_work_dir(spark, work_dir)}/live_sales")
    output_dir.add_text(
        f"{generate_timestamped_name()}.json", payload_df.first()["payload"]
    )
    return payload_df
