"""Connecting flights available to arriving passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import minute_interval
from aerotally.operators.combine import explode_events
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.sources.opening import Source, open_dataset

MIN_CONNECTION_MINUTES = 45
MAX_CONNECTION_MINUTES = 4 * 60

# Tie-break order for equal timestamps: windows open before arrivals and close after them.
_OPENS, _ARRIVES, _CLOSES = -1, 0, 1


def flight_connections(
    spark: SparkSession,
    source: Source,
    *,
    min_wait: int = MIN_CONNECTION_MINUTES,
    max_wait: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Return each flight's connection count, onward airport count and first connection.

    A connection departs ``min_wait`` to ``max_wait`` minutes (inclusive) after the arrival, for
    any airport except the inbound flight's origin.

    Joining arrivals to departures is quadratic at a hub, so this uses a sweep line: each departure
    opens and later closes a window of arrival times, and each arrival counts the open windows.
    """
    if not 0 <= min_wait <= max_wait:
        raise ValueError("waits must satisfy 0 <= min_wait <= max_wait")
    events = _build_hub_events(
        open_dataset(spark, source).table("flights"), min_wait, max_wait
    )
    order_cols = ["at", "event", "flight_number"]
    event = F.col("event")
    open_on_route = F.col("open_on_route")

    # For an arrival, the open windows on its own route are return flights to its origin.
    route_window = SkewSafeWindow.of(
        events, ["hub", "other_end"], order_cols
    ).running_sum(open_on_route=-event)
    open_routes_delta = (
        F.when((event == _OPENS) & (open_on_route == 1), 1)
        .when((event == _CLOSES) & (open_on_route == 0), -1)
        .otherwise(0)
    )

    # Windows close in departure order, so the next to close is the first reachable flight. If
    # that is a return flight, use the next departure with a different destination.
    next_destination_differs = F.col("next_out.other_end") != F.col("other_end")
    next_flight_if_different = F.when(
        next_destination_differs, F.col("next_out.flight_number")
    )
    hub_window = (
        SkewSafeWindow.of(route_window.rows(), ["hub"], order_cols, sized_like=events)
        .running_sum(open_flights=-event, open_routes=open_routes_delta)
        .where(event != _OPENS)
        .following(
            next_out=F.when(event == _CLOSES, F.struct("other_end", "flight_number"))
        )
        .following(later_turn=F.when(event == _CLOSES, next_flight_if_different))
    )

    connection_count = F.col("open_flights") - open_on_route
    return (
        hub_window.rows()
        .where(event == _ARRIVES)
        .select(
            "flight_number",
            connection_count.alias("connections"),
            (F.col("open_routes") - (open_on_route > 0).cast("int")).alias(
                "onward_airports"
            ),
            F.when(
                connection_count > 0, F.coalesce(next_flight_if_different, "later_turn")
            ).alias("first_connection"),
        )
    )


def _build_hub_events(flights: DataFrame, min_wait: int, max_wait: int) -> DataFrame:
    """Emit open, close and arrival events per flight, timestamped as arrival times at the ``hub``."""
    departure_time = F.col("departure_dt_tm")
    outbound = {"hub": F.col("origin"), "other_end": F.col("destination")}
    inbound = {"hub": F.col("destination"), "other_end": F.col("origin")}
    return flights.select(
        "flight_number",
        explode_events(
            {
                **outbound,
                "at": departure_time - minute_interval(max_wait),
                "event": F.lit(_OPENS),
            },
            {
                **outbound,
                "at": departure_time - minute_interval(min_wait),
                "event": F.lit(_CLOSES),
            },
            {**inbound, "at": F.col("arrival_dt_tm"), "event": F.lit(_ARRIVES)},
        ),
    )
