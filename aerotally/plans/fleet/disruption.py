"""Disruption recovery for upcoming flights: delay propagation and passenger rebooking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.money import coalesce_zero
from aerotally.functions.temporal import SNAPSHOT_TIME, Moment, moment
from aerotally.operators.children import prefilter_child_rows
from aerotally.operators.combine import union_by_name
from aerotally.operators.fleet import rename_plane_key, filter_unresolved
from aerotally.operators.flights import (
    ROUTE_KEYS,
    get_departing_flights,
    join_flights,
    get_upcoming_flights,
)
from aerotally.operators.ordered import SkewSafeWindow
from aerotally.operators.sequencing import compute_earliest_starts
from aerotally.operators.skew import skewed_join
from aerotally.sources.dataset import Dataset
from aerotally.sources.opening import Source, open_dataset
from aerotally.sources.scratch import materialize

GROUNDING_PRIORITY = 3

_DEPARTURE_COLUMNS = [*ROUTE_KEYS, "departure_dt_tm"]


def knock_on_delays(
    spark: SparkSession, source: Source, *, now: Moment = SNAPSHOT_TIME
) -> DataFrame:
    """Recompute flight times so that each flight waits for its plane's and crew's earlier flights.

    Flights keep their scheduled order and duration, and delays propagate transitively. Flights that
    have departed by ``now`` keep their times. Flights with a zero or negative duration do not delay
    other flights.
    """
    data = open_dataset(spark, source)
    now_ts = moment(now)
    departure = F.col("departure_dt_tm")
    arrival = F.col("arrival_dt_tm")
    active_flights = get_upcoming_flights(data, now).where(arrival > departure)
    crew = join_flights(
        prefilter_child_rows(data, "flight_crew", "flight", active_flights),
        active_flights,
    )

    def to_task_resources(df: DataFrame, resource: Column) -> DataFrame:
        time_columns = [
            (departure - now_ts).alias("planned"),
            (arrival - departure).alias("duration"),
        ]
        task_columns = [
            F.col("flight_number").alias("task"),
            *time_columns,
            (departure <= now_ts).alias("is_fixed"),
        ]
        return df.select(resource.alias("resource"), *task_columns)

    plane_tasks = to_task_resources(active_flights, F.concat(F.lit("plane "), "plane"))
    starts = compute_earliest_starts(
        plane_tasks.union(to_task_resources(crew, F.concat(F.lit("crew "), "crew_id")))
    )
    new_departure = F.coalesce(now_ts + F.col("start"), departure)
    return (
        data.table("flights")
        .join(
            starts.withColumnRenamed("task", "flight_number"), "flight_number", "left"
        )
        .select(
            "flight_number",
            new_departure.alias("new_departure"),
            (arrival + (new_departure - departure)).alias("new_arrival"),
            (new_departure > departure).alias("delayed"),
        )
    )


def rebook_passengers(
    spark: SparkSession, source: Source, *, now: Moment = SNAPSHOT_TIME
) -> DataFrame:
    """Return each upcoming ticket's flight after rebooking from oversold and grounded flights.

    A plane with an open service request of the highest priority is grounded and has no seats.
    Tickets fill their original flight in order of sale. Displaced tickets, ordered by departure and
    then by sale, each take the first free seat on the same route that departs no earlier.
    ``status`` is ``kept``, ``rebooked`` or ``unseated``.
    """
    data = open_dataset(spark, source)
    flights = materialize(_get_flights_with_capacity(data, now))
    tickets = join_flights(
        prefilter_child_rows(data, "tickets", "flight", flights), flights
    )
    sizing_df = data.scan("tickets").withColumnRenamed("flight", "flight_number")
    ticket_window = SkewSafeWindow.of(
        tickets, ["flight_number"], ["ticket_number"], sizing_df
    )
    ranked_tickets = materialize(ticket_window.running_sum(place=F.lit(1)).rows())
    has_seat = F.col("place") <= F.col("seats")

    # Number each route's free seats from 1, in order of departure.
    occupancy = flights.join(
        ranked_tickets.groupBy("flight_number").count(), "flight_number", "left"
    )
    occupancy = occupancy.withColumn(
        "free", F.greatest(F.col("seats") - coalesce_zero("count"), F.lit(0))
    )
    seat_ranges = SkewSafeWindow.of(
        occupancy, ROUTE_KEYS, ["departure_dt_tm", "flight_number"], flights
    )
    seat_ranges = materialize(seat_ranges.running_sum(last_seat=F.col("free")).rows())
    first_seat = F.col("last_seat") - F.col("free") + 1
    first_eligible_seats = seat_ranges.groupBy(*_DEPARTURE_COLUMNS).agg(
        F.min(first_seat).alias("first_seat")
    )
    free_seats = seat_ranges.where("free > 0").select(
        *ROUTE_KEYS,
        first_seat.alias("seat"),
        F.struct("flight_number", "last_seat").alias("offer"),
    )

    # Each passenger takes their first eligible seat or the one after the last assigned seat,
    # whichever is later. The seat number is therefore the queue position (``turn``) plus the
    # running maximum of seats skipped, up to and including that passenger.
    displaced = ranked_tickets.where(~has_seat)
    waitlist = skewed_join(displaced, first_eligible_seats, _DEPARTURE_COLUMNS)
    seat_offset = F.col("turn") - F.col("first_seat")
    seat_requests = (
        SkewSafeWindow.of(
            waitlist, ROUTE_KEYS, ["departure_dt_tm", "ticket_number"], displaced
        )
        .running_sum(turn=F.lit(1))
        .least_previous(earlier_lead=seat_offset)
        .rows()
        .withColumn("seat", F.col("turn") - F.least(seat_offset, "earlier_lead"))
    )
    reassigned = _assign_new_flights(
        seat_requests, free_seats, union_by_name([flights, displaced])
    )
    unchanged = ranked_tickets.where(has_seat).withColumn(
        "new_flight", F.col("flight_number")
    )
    status = F.when(has_seat, "kept").when(F.col("new_flight").isNull(), "unseated")
    return unchanged.unionByName(reassigned.select(unchanged.columns)).select(
        "ticket_number",
        F.col("flight_number").alias("old_flight"),
        "new_flight",
        status.otherwise("rebooked").alias("status"),
    )


def _assign_new_flights(
    seat_requests: DataFrame, free_seats: DataFrame, sizing_df: DataFrame
) -> DataFrame:
    """Add the ``new_flight`` for each requested ``seat``, or null past the route's last free seat.

    This is an as-of join: each flight's free seats form a single row, sorted among the requests by
    its first seat number. The cost therefore does not grow with the number of unused seats.
    """
    merged = union_by_name([seat_requests, free_seats]).withColumn(
        "is_claim", F.col("offer").isNull()
    )
    is_in_seat_range = F.col("seat") <= F.col("nearest.last_seat")
    return (
        SkewSafeWindow.of(merged, ROUTE_KEYS, ["seat", "is_claim"], sizing_df)
        .last_known(nearest=F.col("offer"))
        .rows()
        .where("is_claim")
        .withColumn(
            "new_flight", F.when(is_in_seat_range, F.col("nearest.flight_number"))
        )
    )


def _get_flights_with_capacity(data: Dataset, now: Moment) -> DataFrame:
    """Return flights of known planes that depart after ``now``, with their usable ``seats``."""
    grounding_requests = filter_unresolved(data.table("service_requests")).where(
        F.col("priority") == GROUNDING_PRIORITY
    )
    grounded_planes = grounding_requests.select(
        "plane", F.lit(0).alias("seats_if_grounded")
    ).distinct()
    seats = F.coalesce("seats_if_grounded", F.greatest("capacity", F.lit(0))).alias(
        "seats"
    )
    return (
        get_departing_flights(data, now)
        .where(F.col("departure_dt_tm") > moment(now))
        .join(rename_plane_key(data.table("planes")), "plane")
        .join(grounded_planes, "plane", "left")
        .select("flight_number", *_DEPARTURE_COLUMNS, seats)
    )
