"""Running totals over ticket and flight streams. Each micro-batch writes only its deltas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.temporal import (
    SNAPSHOT_TIME,
    Moment,
    hour_start,
    timestamp_sql,
)
from aerotally.operators.combine import explode_events
from aerotally.operators.flights import is_completed
from aerotally.operators.sales import (
    aggregate_sales_by_email,
    get_reservation_customers,
    aggregate_sales_by_customer,
    aggregate_sales_by_flight,
    with_sales,
)
from aerotally.operators.skew import prefilter_by_key_ranges
from aerotally.sources.dataset import Dataset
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

FLIGHT_TOTALS = MergedTable.of_totals("flight_totals", ["flight_number"])
ADDRESS_TOTALS = MergedTable.of_totals("address_totals", ["email"])
AIRPORT_TRAFFIC = MergedTable.of_totals("airport_traffic", ["airport", "hour_start"])

_FLIGHT_SALE_COLUMNS = ("ticket_number", "flight", "price")
_RESERVED_SALE_COLUMNS = ("ticket_number", "reservation", "price")


def start_flight_totals_stream(
    tickets: DataFrame,
    dataset: Dataset,
    store: Store,
    now: Moment = SNAPSHOT_TIME,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``flight_totals``: ticket count and revenue per flight completed by ``now``.

    Tickets for later flights are skipped permanently, so a store is pinned to its first ``now``.
    """
    with store.change() as txn:
        if txn.note(FLIGHT_TOTALS.name, timestamp_sql(now)) != timestamp_sql(now):
            raise ValueError(
                f"{store} keeps flight totals as of {txn.note(FLIGHT_TOTALS.name)}"
            )
        txn.set_note(FLIGHT_TOTALS.name, timestamp_sql(now))
    completed_flights = (
        dataset.table("flights").where(is_completed(now)).select("flight_number")
    )
    FLIGHT_TOTALS.start_with(
        store, with_sales(completed_flights, create_empty_batch(tickets))
    )

    def compute_deltas(new_tickets: DataFrame) -> DataFrame:
        flight_keys = new_tickets.select(F.col("flight").alias("flight_number"))
        return aggregate_sales_by_flight(new_tickets).join(
            prefilter_by_key_ranges(completed_flights, flight_keys, "flight_number"),
            "flight_number",
        )

    return _start_totals_stream(
        deduplicate_stream(tickets, *_FLIGHT_SALE_COLUMNS),
        compute_deltas,
        FLIGHT_TOTALS,
        store,
        trigger_interval,
    )


def start_address_totals_stream(
    tickets: DataFrame,
    dataset: Dataset,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``address_totals``: ticket count and spend per customer email in ``dataset``."""
    accounts = dataset.table("customer_accounts")
    reservations = dataset.table("reservations")
    initial_totals = aggregate_sales_by_email(
        accounts, aggregate_sales_by_customer(create_empty_batch(tickets), reservations)
    )
    ADDRESS_TOTALS.start_with(store, initial_totals)

    def compute_deltas(new_tickets: DataFrame) -> DataFrame:
        reservation_keys = new_tickets.select(
            F.col("reservation").alias("reservation_id")
        )
        candidate_reservations = prefilter_by_key_ranges(
            reservations, reservation_keys, "reservation_id"
        )
        candidate_accounts = prefilter_by_key_ranges(
            accounts, get_reservation_customers(candidate_reservations), "customer_id"
        )
        return aggregate_sales_by_email(
            candidate_accounts,
            aggregate_sales_by_customer(new_tickets, candidate_reservations),
            "inner",
        )

    reserved_tickets = tickets.where(F.col("reservation").isNotNull())
    return _start_totals_stream(
        deduplicate_stream(reserved_tickets, *_RESERVED_SALE_COLUMNS),
        compute_deltas,
        ADDRESS_TOTALS,
        store,
        trigger_interval,
    )


def start_airport_traffic_stream(
    flights: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``airport_traffic``: departures and arrivals per airport and hour."""
    AIRPORT_TRAFFIC.start_with(store, _to_traffic_events(create_empty_batch(flights)))
    return _start_totals_stream(
        flights, _to_traffic_events, AIRPORT_TRAFFIC, store, trigger_interval
    )


def stream_flight_revenue(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    now: Moment = SNAPSHOT_TIME,
) -> DataFrame:
    """Aggregate the ticket stream and return tickets sold and revenue per completed flight."""
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    tickets = read_table_stream(
        dataset, "tickets", store, "flight_totals_feed", batches, _FLIGHT_SALE_COLUMNS
    )
    start_flight_totals_stream(tickets, dataset, store, now).awaitTermination()
    return FLIGHT_TOTALS.compacted(store)


def stream_customer_activity(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Aggregate the ticket stream and return ticket count and spend per customer email."""
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    tickets = read_table_stream(
        dataset,
        "tickets",
        store,
        "address_totals_feed",
        batches,
        _RESERVED_SALE_COLUMNS,
    )
    start_address_totals_stream(tickets, dataset, store).awaitTermination()
    return ADDRESS_TOTALS.compacted(store)


def stream_airport_traffic(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count streamed departures and arrivals per airport and hour, with no bound on late data."""
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    columns = ("origin", "departure_dt_tm", "destination", "arrival_dt_tm")
    flights = read_table_stream(
        dataset, "flights", store, "airport_traffic_feed", batches, columns
    )
    start_airport_traffic_stream(flights, store).awaitTermination()
    return AIRPORT_TRAFFIC.compacted(store)


def _start_totals_stream(
    stream: DataFrame,
    compute_deltas: Callable[[DataFrame], DataFrame],
    totals: MergedTable,
    store: Store,
    trigger_interval: str | None,
) -> StreamingQuery:
    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        totals.merge(txn, compute_deltas(batch))

    return start_store_sink(stream, store, totals.name, merge_batch, trigger_interval)


def _to_traffic_events(flights: DataFrame) -> DataFrame:
    def build_event(
        airport_col: str, time_col: str, is_departure: bool
    ) -> dict[str, Column]:
        return {
            "airport": F.col(airport_col),
            "hour_start": hour_start(time_col),
            "departures": F.lit(is_departure).cast("bigint"),
            "arrivals": F.lit(not is_departure).cast("bigint"),
        }

    return flights.select(
        explode_events(
            build_event("origin", "departure_dt_tm", is_departure=True),
            build_event("destination", "arrival_dt_tm", is_departure=False),
        )
    )
