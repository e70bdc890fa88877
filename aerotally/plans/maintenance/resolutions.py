"""Merge incoming resolutions into stored service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import coalesce_zero
from aerotally.functions.temporal import SNAPSHOT_TIME, Moment
from aerotally.operators.fleet import is_resolved_in_window, sum_spend_by_request
from aerotally.operators.loading import copy_missing_tables
from aerotally.operators.skew import prefilter_by_key_ranges
from aerotally.sources.dataset import OverlayDataset
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.schema import SERVICE_REQUESTS
from aerotally.sources.scratch import materialize, release
from aerotally.sources.store import Store

UNMATCHED_RESOLUTIONS = "unmatched_resolutions"

_REQUESTS, (_NUMBER,) = SERVICE_REQUESTS.name, SERVICE_REQUESTS.key


def resolve_service_requests(
    spark: SparkSession,
    source: Source,
    *,
    resolutions: str | DataFrame | None = None,
    store_root: str | None = None,
    deliveries: int = 1,
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Merge resolutions into the stored requests, and return each request's costs before and after.

    ``resolutions`` is a DataFrame or Parquet path with ``service_request_number`` and
    ``resolution_dt`` columns, and defaults to the source's own requests. It is merged in
    ``deliveries`` batches, each committed separately. The costs are those that `repair_costs`
    includes for the past year.
    """
    data = open_dataset(spark, source)
    store = open_store(spark, store_root)
    with store.change() as txn:
        copy_missing_tables(txn, data, [_REQUESTS])
    in_cost_window = is_resolved_in_window(None, None, now)
    before_merge = store.table(_REQUESTS).select(
        _NUMBER,
        F.col("resolution_dt").isNull().alias("was_open"),
        in_cost_window.alias("counted"),
    )
    if resolutions is None:
        resolutions = data.scan(_REQUESTS)
    elif not isinstance(resolutions, DataFrame):
        resolutions = spark.read.parquet(resolutions)
    for batch in range(deliveries):
        merge_resolutions(
            store, resolutions.where(F.pmod(F.hash(_NUMBER), deliveries) == batch)
        )

    after_merge = store.table(_REQUESTS)
    orders = OverlayDataset(store, data).table(
        "part_orders", "service_request", "total_price"
    )
    return (
        after_merge.join(before_merge, _NUMBER)
        .join(sum_spend_by_request(orders), _NUMBER, "left")
        .select(
            *after_merge.columns,
            "was_open",
            coalesce_zero(F.when(F.col("counted"), F.col("spend"))).alias(
                "costs_before"
            ),
            coalesce_zero(F.when(in_cost_window, F.col("spend"))).alias("costs_after"),
        )
    )


def merge_resolutions(store: Store, resolutions: DataFrame) -> None:
    """Update ``resolution_dt`` in the stored requests, matching on request number, and commit.

    The latest date for each request is kept, including the stored one, so the merge is idempotent
    and order-independent. Resolutions for unknown requests are saved in ``unmatched_resolutions``
    and retried on every merge. Rows with a null request number or date are ignored.
    """
    incoming = resolutions.select(
        F.col(_NUMBER).cast("bigint"), F.col("resolution_dt").cast("date")
    )
    with store.change() as txn:
        has_pending = txn.has(UNMATCHED_RESOLUTIONS)
        pending = txn.scan(UNMATCHED_RESOLUTIONS) if has_pending else incoming.limit(0)
        candidates = incoming.dropna().union(pending)
        stored_requests = prefilter_by_key_ranges(
            txn.scan(_REQUESTS), candidates, _NUMBER
        )
        joined = materialize(
            candidates.groupBy(_NUMBER)
            .agg(F.max("resolution_dt").alias("resolved"))
            .join(
                stored_requests.select(
                    _NUMBER, "resolution_dt", F.lit(True).alias("known")
                ),
                _NUMBER,
                "left",
            )
        )
        updates = joined.where(
            "known AND (resolution_dt IS NULL OR resolved > resolution_dt)"
        )
        unmatched = (
            joined.where("known IS NULL")
            .select(_NUMBER, "resolved")
            .toDF(*incoming.columns)
        )

        def apply_updates(requests: DataFrame) -> DataFrame:
            with_updates = requests.join(
                updates.select(_NUMBER, "resolved"), _NUMBER, "left"
            )
            resolution_date = F.coalesce("resolved", "resolution_dt")
            return with_updates.withColumn("resolution_dt", resolution_date).select(
                requests.columns
            )

        if not updates.isEmpty():
            txn.rewrite(_REQUESTS, apply_updates)
        if not (
            has_pending
            and unmatched.subtract(pending).union(pending.subtract(unmatched)).isEmpty()
        ):
            txn.replace(UNMATCHED_RESOLUTIONS, unmatched)
        release(joined)
