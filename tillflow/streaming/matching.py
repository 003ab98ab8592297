"""Stream-stream joins of carts and orders to find converted and abandoned carts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import (
    MINUTE,
    SECOND,
    format_duration,
    elapsed,
    period_index,
    period_start,
    add_duration,
)
from tillflow.operators.cleaning import (
    clean_records,
    deduplicate_within_batches,
    select_valid_records,
)
from tillflow.operators.windows import (
    WATERMARK_COLUMN,
    after_epoch,
    with_watermark_column,
)
from tillflow.session import session_settings
from tillflow.sources.topics import CARTS, ORDERS
from tillflow.storage.scratch import materialize
from tillflow.streaming.runtime import Runtime, await_queries

CART_ORDER_MATCHES_TABLE = "cart_order_matches"
EXPIRED_CARTS_TABLE = "expired_carts"

CART_TIMEOUT = timedelta(minutes=30)

_CART_COLUMNS = ("cart_id", "cart_time", "user_id", "cart_total")
_STATE_KEY = ("cart_id", "minute", "salt")
_TRIGGER_INTERVAL = "30 seconds"
# Time slice length as a multiple of the cart timeout, chosen so that few orders span two slices.
_TIMEOUTS_PER_SLICE = 4


def start_cart_order_matches(
    runtime: Runtime, wait: timedelta = CART_TIMEOUT
) -> StreamingQuery:
    """Join each cart to every order placed for it within ``wait``, regardless of arrival order.

    To limit skew, a cart's orders are spread across state keys by minute and salt. Each cart is
    buffered once and replicated only to the keys that receive an order for it.
    """
    num_salts = runtime.sizing.join_salts
    watermark_delay = runtime.watermark_delay
    # Share one source so that an order and its state key always arrive in the same micro-batch.
    messages = runtime.messages(ORDERS)
    carts = _read_cart_stream(runtime).filter(all_not_null("cart_id"))
    replicated_carts = _replicate_carts_to_keys(
        carts, _distinct_order_keys(messages, num_salts, watermark_delay), wait
    )
    order_cols = ["cart_id", *ORDERS.key, WATERMARK_COLUMN]
    orders = clean_records(
        messages, ORDERS, order_cols, watermark_delay, runtime.clock(ORDERS)
    )
    salted_orders = _with_salted_key(
        orders.filter(all_not_null("cart_id", *ORDERS.key)), num_salts
    )
    key_conditions = [
        replicated_carts[name] == salted_orders[name] for name in _STATE_KEY
    ]
    time_condition = _time_range_condition(
        timedelta(0), MINUTE, "minute_clock", after=WATERMARK_COLUMN
    )
    joined = replicated_carts.join(salted_orders, [*key_conditions, time_condition])
    matches = joined.filter(
        _overlaps_wait_window("order_timestamp", "order_timestamp", wait)
    ).select(
        replicated_carts["cart_id"],
        "cart_time",
        *ORDERS.key,
        "user_id",
        "cart_total",
        elapsed("cart_time", "order_timestamp", SECOND).alias("seconds_to_order"),
    )
    with session_settings(runtime.spark, runtime.sizing.join_settings()):
        return runtime.serve(CART_ORDER_MATCHES_TABLE, matches, _TRIGGER_INTERVAL)


def start_expired_carts(
    runtime: Runtime, wait: timedelta = CART_TIMEOUT
) -> StreamingQuery:
    """Append carts with no order within ``wait``, once both streams' watermarks pass the timeout.

    Each cart's orders are pre-aggregated to the first and last timestamp per minute. This gives
    the same result and bounds the join fan-out, however many orders reference a cart. Aggregates
    stay in state as long as their cart, so the state shows which buffered carts have an order.
    """
    if wait < MINUTE:
        raise ValueError("carts must wait for at least a minute")
    max_gap = wait + MINUTE
    # Carts with a null id never match; give each its own slice to avoid skew on the null key.
    null_id_slice = F.when(F.col("cart_id").isNull(), F.unix_micros("cart_time"))
    cart_slice = null_id_slice.otherwise(_slice("cart_clock", max_gap))
    carts = _read_cart_stream(runtime).withColumn("cart_slice", cart_slice)

    orders = select_valid_records(
        runtime.messages(ORDERS), ORDERS, ["cart_id", *ORDERS.key]
    )
    order_slices = F.sequence(
        _slice(add_duration(WATERMARK_COLUMN, -max_gap), max_gap),
        _slice(WATERMARK_COLUMN, max_gap),
    )
    order_windows = (
        with_watermark_column(
            orders, after_epoch("order_timestamp"), runtime.watermark_delay
        )
        .filter(all_not_null("cart_id", "order_id"))
        .groupBy(
            F.col("cart_id").alias("ordered_cart"),
            F.window(WATERMARK_COLUMN, format_duration(MINUTE)),
        )
        .agg(
            F.min("order_timestamp").alias("first"),
            F.max("order_timestamp").alias("last"),
        )
        .select(
            "ordered_cart",
            F.window_time("window").alias(WATERMARK_COLUMN),
            "first",
            "last",
        )
        .withColumn("order_slice", F.explode(order_slices))
    )
    key_condition = F.expr("cart_id = ordered_cart AND cart_slice = order_slice")
    time_condition = _time_range_condition(-max_gap, max_gap) & _overlaps_wait_window(
        "first", "last", wait
    )
    unmatched = carts.join(
        order_windows, key_condition & time_condition, "left"
    ).filter("ordered_cart IS NULL")
    expired_carts = unmatched.select(*_CART_COLUMNS)
    return runtime.serve(
        EXPIRED_CARTS_TABLE, expired_carts, _TRIGGER_INTERVAL, waits_for_watermark=True
    )


def get_pending_carts(runtime: Runtime, wait: timedelta = CART_TIMEOUT) -> DataFrame:
    """Return unmatched carts from the stopped query's state store, without modifying the state."""
    cart_state = runtime.state(
        EXPIRED_CARTS_TABLE, "symmetricHashJoin", joinSide="left"
    )
    if cart_state is None:
        return runtime.read(EXPIRED_CARTS_TABLE).limit(0)
    window_cols = ("ordered_cart", "first", "last")
    closed_windows = runtime.state(
        EXPIRED_CARTS_TABLE, "symmetricHashJoin", joinSide="right"
    ).select("value.*")
    open_windows = runtime.state(EXPIRED_CARTS_TABLE, "stateStoreSave").select(
        "key.cart_id", "value.*"
    )
    order_windows = closed_windows.select(*window_cols).union(
        open_windows.toDF(*window_cols)
    )
    join_condition = F.expr("cart_id = ordered_cart") & _overlaps_wait_window(
        "first", "last", wait
    )
    buffered_carts = cart_state.select("value.*").select(*_CART_COLUMNS)
    return materialize(buffered_carts.join(order_windows, join_condition, "left_anti"))


def stream_cart_order_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return archived carts joined to orders placed within 30 minutes, with the time to order."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_cart_order_matches(runtime))
    return runtime.read(CART_ORDER_MATCHES_TABLE)


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the archived carts with no order within 30 minutes.

    Carts that have not expired yet are included provisionally, based on the input so far. They
    remain in the checkpointed state, so a later run can still match them to orders.
    """
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_expired_carts(runtime))
    return runtime.read(EXPIRED_CARTS_TABLE).unionByName(get_pending_carts(runtime))


def _read_cart_stream(runtime: Runtime) -> DataFrame:
    carts = runtime.records(
        CARTS, [*CARTS.key, "user_id", "cart_total", WATERMARK_COLUMN]
    )
    renamed = carts.withColumnsRenamed(
        {"timestamp": "cart_time", WATERMARK_COLUMN: "cart_clock"}
    )
    return renamed.filter(all_not_null("cart_time"))


def _with_salted_key(orders: DataFrame, num_salts: int) -> DataFrame:
    salt = F.pmod(F.hash(*ORDERS.key), F.lit(num_salts))
    return orders.withColumns(
        {"minute": period_start("order_timestamp", MINUTE), "salt": salt}
    )


def _distinct_order_keys(
    messages: DataFrame, num_salts: int, watermark_delay: timedelta
) -> DataFrame:
    """Emit each state key once, on its first order, with the end of its minute as ``minute_clock``.

    Duplicates of an order may reference different carts and deduplication may keep any of them, so
    all are included here.
    """
    orders = _with_salted_key(
        select_valid_records(messages, ORDERS, ["cart_id", *ORDERS.key]), num_salts
    )
    order_keys = deduplicate_within_batches(
        orders.drop("order_id"), list(_STATE_KEY), "order_timestamp"
    )
    return (
        with_watermark_column(
            order_keys, after_epoch("order_timestamp"), watermark_delay
        )
        .withColumn("window", F.window(WATERMARK_COLUMN, format_duration(MINUTE)))
        .select(*_STATE_KEY, F.window_time("window").alias("minute_clock"))
        .dropDuplicates()
    )


def _replicate_carts_to_keys(
    carts: DataFrame, order_keys: DataFrame, wait: timedelta
) -> DataFrame:
    """Replicate each cart to those of its ``order_keys`` whose minute overlaps its wait window."""
    max_gap = wait + MINUTE
    order_slices = F.sequence(
        *(_slice(add_duration("minute", offset), max_gap) for offset in (-wait, MINUTE))
    )
    order_keys = order_keys.withColumnRenamed("cart_id", "ordered_cart")
    order_keys = order_keys.withColumn("order_slice", F.explode(order_slices))
    slice_condition = _slice("cart_time", max_gap) == F.col("order_slice")
    time_condition = _time_range_condition(timedelta(0), max_gap, "minute_clock")
    replicated_carts = carts.join(
        order_keys, [F.expr("cart_id = ordered_cart"), slice_condition, time_condition]
    )
    # Use minute_clock as the event time; with cart_clock, a buffered cart would be dropped as late.
    return replicated_carts.select(*_CART_COLUMNS, "minute", "salt", "minute_clock")


def _slice(time_col: Column | str, wait: timedelta) -> Column:
    """Return a time slice index, used in the join key to split up long-lived hot keys."""
    return period_index(time_col, _TIMEOUTS_PER_SLICE * wait)


def _overlaps_wait_window(start_col: str, end_col: str, wait: timedelta) -> Column:
    """Return whether the range from ``start_col`` to ``end_col`` overlaps a cart's wait window."""
    overlaps = F.greatest(start_col, "cart_time") <= F.least(
        end_col, add_duration("cart_time", wait)
    )
    return overlaps.eqNullSafe(True)


def _time_range_condition(
    min_gap: timedelta,
    max_gap: timedelta,
    time_col: str = WATERMARK_COLUMN,
    after: str = "cart_clock",
) -> Column:
    """Build an event-time range condition in the form Spark needs to evict join state."""
    intervals = (
        F.expr(f"interval {format_duration(gap)}") for gap in (min_gap, max_gap)
    )
    return F.col(time_col).between(*(F.col(after) + interval for interval in intervals))
