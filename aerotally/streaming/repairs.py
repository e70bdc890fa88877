"""Monthly repair costs from independently arriving streams of part orders and service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.temporal import month_start
from aerotally.operators.combine import union_by_name
from aerotally.operators.fleet import sum_spend_by_request
from aerotally.operators.skew import prefilter_by_key_ranges
from aerotally.sources.merged import MergedTable
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.store import Transaction, Store
from aerotally.streaming.runtime import (
    DEFAULT_BATCHES,
    deduplicate_stream,
    create_empty_batch,
    start_store_sink,
    read_table_stream,
)

_REQUEST_KEY = "service_request_number"
_REQUEST_COLUMNS = (_REQUEST_KEY, "plane", "resolution_dt")
_ORDER_COLUMNS = ("order_id", "service_request", "total_price")

MONTHLY_REPAIRS = MergedTable.of_totals(
    "monthly_repairs", ["plane", "resolution_month"]
)
# Pending orders are retracted with negated rows; a request is dropped once its totals net to zero.
_PENDING_ORDER_TOTALS = MergedTable.of_totals("waiting_orders", [_REQUEST_KEY])
PENDING_ORDERS = MergedTable(
    _PENDING_ORDER_TOTALS.name,
    lambda df: _PENDING_ORDER_TOTALS.fold(df).where("order_count != 0 OR spend != 0"),
)
ARRIVED_REQUESTS = "arrived_requests"


def start_monthly_repairs_stream(
    orders: DataFrame,
    requests: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``monthly_repairs``: order count and cost per plane and resolution month.

    A stream-stream join would keep every order in state indefinitely, with all orders of a
    request in one task. Instead, orders whose request has not arrived are aggregated into one
    ``waiting_orders`` row per request, which is retracted when the request arrives.
    """
    events = union_by_name(
        [
            deduplicate_stream(orders, *_ORDER_COLUMNS),
            requests.select(*_REQUEST_COLUMNS),
        ]
    )
    with store.change() as draft:
        if not draft.has(MONTHLY_REPAIRS.name):
            empty_batch = create_empty_batch(events)
            PENDING_ORDERS.merge(draft, sum_spend_by_request(empty_batch))
            _match_orders_to_requests(draft, empty_batch)
    return start_store_sink(
        events, store, MONTHLY_REPAIRS.name, _match_orders_to_requests, trigger_interval
    )


def stream_repair_costs(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join the part order and service request streams into monthly repair costs per plane.

    Either side may arrive first, with no bound on lateness. Orders whose request is unresolved
    or never arrives are excluded.
    """
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    orders = read_table_stream(
        dataset, "part_orders", store, "order_feed", batches, _ORDER_COLUMNS
    )
    requests = read_table_stream(
        dataset, "service_requests", store, "request_feed", batches, _REQUEST_COLUMNS
    )
    start_monthly_repairs_stream(orders, requests, store).awaitTermination()
    return MONTHLY_REPAIRS.compacted(store)


def _match_orders_to_requests(draft: Transaction, batch: DataFrame) -> None:
    """Add new and pending orders of resolved requests to the totals, and buffer unmatched orders.

    Scans of the stored requests and pending orders are limited to the batch's key ranges.
    """
    is_order = F.col("order_id").isNotNull()
    new_requests = draft.append(
        ARRIVED_REQUESTS, batch.where(~is_order).select(*_REQUEST_COLUMNS)
    )
    pending = prefilter_by_key_ranges(
        draft.scan(PENDING_ORDERS.name), new_requests, _REQUEST_KEY
    )
    matched_pending = PENDING_ORDERS.fold(
        pending.join(new_requests, _REQUEST_KEY, "left_semi")
    )
    new_order_totals = sum_spend_by_request(batch.where(is_order))
    batch_keys = batch.select(
        F.coalesce("service_request", _REQUEST_KEY).alias(_REQUEST_KEY)
    )
    requests = prefilter_by_key_ranges(
        draft.scan(ARRIVED_REQUESTS), batch_keys, _REQUEST_KEY
    )

    order_totals = new_order_totals.unionByName(matched_pending)
    repair_deltas = order_totals.join(
        requests.dropna(subset="resolution_dt"), _REQUEST_KEY
    ).select(
        "plane",
        month_start("resolution_dt").alias("resolution_month"),
        "order_count",
        F.col("spend").alias("repair_costs"),
    )
    MONTHLY_REPAIRS.merge(draft, repair_deltas)
    retractions = matched_pending.withColumns(
        {name: -F.col(name) for name in ("order_count", "spend")}
    )
    PENDING_ORDERS.merge(
        draft,
        new_order_totals.join(requests, _REQUEST_KEY, "left_anti").unionByName(
            retractions
        ),
    )
