"""Geographic points and geodesic distances on the WGS 84 ellipsoid.

The series expansions are from T. Vincenty, "Direct and inverse solutions of geodesics on the
ellipsoid" (1975). Vincenty's iteration fails to converge for nearly antipodal points, so this
module solves for the initial azimuth instead. With the endpoints in the canonical form of
C. Karney, "Algorithms for geodesics" (2013), the longitude difference increases monotonically with
the azimuth, so bisection serves as a fallback when Newton's method does not converge.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid parameters and spatial reference ID.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
WGS84_SRID = 4326

_POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = 1 / (1 - FLATTENING) ** 2 - 1
_NEWTON_STEPS = 8
_BISECTION_STEPS = 40
_CONVERGENCE_TOLERANCE_RADIANS = 1e-10


def geo_point(lat: Column, lon: Column) -> Column:
    """Build a ``(lat, lon, srid)`` struct from degrees, or null if the coordinates are invalid."""
    is_valid = lat.between(-90, 90) & (F.abs(lon) < math.inf)
    point = F.struct(
        lat.alias("lat"), lon.alias("lon"), F.lit(WGS84_SRID).alias("srid")
    )
    return F.when(is_valid, point)


def geodesic_km(origin: Column, dest: Column) -> Column:
    """Return the geodesic distance in km, accurate to 1 mm, or null if either point is null.

    This costs hundreds of operations per row, so compute it on distinct pairs and join the result.
    """
    raw_lon_diff = F.abs(origin.lon - dest.lon) % 360
    lon_diff = F.least(raw_lon_diff, 360 - raw_lon_diff)
    is_same_point = (origin.lat == dest.lat) & (
        (lon_diff == 0) | (F.abs(origin.lat) == 90)
    )
    return F.when(is_same_point, 0.0).when(
        ~is_same_point,
        _bind(_canonicalize_endpoints(origin, dest, lon_diff), _solve_inverse_geodesic),
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _canonicalize_endpoints(
    origin: Column, dest: Column, lon_diff_degrees: Column
) -> Column:
    """Swap and reflect the endpoints so the start is south of the equator and the nearer to a pole.

    ``south`` is the reduced latitude of the start, positive southward, and ``north`` is that of the
    end, positive northward. ``gap`` is the longitude difference. All three are in radians.
    """
    south = F.greatest(F.abs(origin.lat), F.abs(dest.lat))
    north = -F.signum(origin.lat * dest.lat) * F.least(
        F.abs(origin.lat), F.abs(dest.lat)
    )
    south, north = (
        F.atan(F.tan(F.radians(lat)) * (1 - FLATTENING)) for lat in (south, north)
    )
    return _named_struct(south=south, north=north, gap=F.radians(lon_diff_degrees))


def _solve_inverse_geodesic(ends: Column) -> Column:
    """Find the arc that spans the endpoints' longitude difference and return its length in km."""

    def refine_azimuth(state: Column, step: Column) -> Column:
        def update_state(arc: Column) -> Column:
            residual = ends.gap - _longitude_difference(arc)
            return _bind(
                residual, lambda r: _update_search_state(state, r, arc.turn_rate, step)
            )

        return F.when(state.settled, state).otherwise(
            _bind(_auxiliary_sphere_arc(ends, state.azimuth), update_state)
        )

    def compute_distance(arc: Column) -> Column:
        # Add the residual longitude as distance along the parallel. This is negligible except on
        # the equator, where the azimuth does not determine the distance.
        residual = ends.gap - _longitude_difference(arc)
        return _arc_length_km(arc) + residual * arc.heading * EQUATORIAL_RADIUS_KM

    north_component = F.cos(ends.south) * F.tan(ends.north) + F.sin(ends.south) * F.cos(
        ends.gap
    )
    spherical_azimuth = F.atan2(F.sin(ends.gap), north_component)
    initial_state = _named_struct(
        low=F.lit(0.0), high=F.pi(), azimuth=spherical_azimuth, settled=F.lit(False)
    )
    steps = F.sequence(F.lit(1), F.lit(_NEWTON_STEPS + _BISECTION_STEPS))
    return F.aggregate(
        steps,
        initial_state,
        refine_azimuth,
        lambda state: _bind(
            _auxiliary_sphere_arc(ends, state.azimuth), compute_distance
        ),
    )


def _update_search_state(
    state: Column, residual: Column, turn_rate: Column, step: Column
) -> Column:
    low = F.when(residual >= 0, state.azimuth).otherwise(state.low)
    high = F.when(residual >= 0, state.high).otherwise(state.azimuth)
    newton_estimate = state.azimuth + residual * turn_rate
    converged = F.abs(residual) < _CONVERGENCE_TOLERANCE_RADIANS
    azimuth = (
        F.when(converged, state.azimuth)
        .when(
            (step <= _NEWTON_STEPS) & newton_estimate.between(low, high),
            newton_estimate,
        )
        .otherwise((low + high) / 2)
    )
    return _named_struct(low=low, high=high, azimuth=azimuth, settled=converged)


def _auxiliary_sphere_arc(ends: Column, azimuth: Column) -> Column:
    """Compute the auxiliary-sphere arc from the start point at ``azimuth`` to the end latitude.

    ``heading`` is the sine of the great circle's azimuth at the equator, and ``turn_rate`` is the
    derivative of ``azimuth`` with respect to longitude. Locals follow Karney's notation: alpha is
    azimuth, beta is reduced latitude, sigma is arc length and omega is spherical longitude.
    """
    sin_alpha0 = F.sin(azimuth) * F.cos(ends.south)
    north_component_start = F.cos(azimuth) * F.cos(ends.south)
    cos_sq_beta_diff = F.abs(
        F.sin(ends.south + ends.north) * F.sin(ends.south - ends.north)
    )
    north_component_end = F.sqrt(north_component_start**2 + cos_sq_beta_diff)
    sigma_to_equator = F.atan2(F.sin(ends.south), north_component_start)
    sigma_from_equator = F.atan2(F.sin(ends.north), north_component_end)
    omega_to_equator = F.atan2(sin_alpha0 * F.sin(ends.south), north_component_start)
    omega_from_equator = F.atan2(sin_alpha0 * F.sin(ends.north), north_component_end)
    return _named_struct(
        heading=sin_alpha0,
        angle=sigma_from_equator + sigma_to_equator,
        middle=F.cos(sigma_from_equator - sigma_to_equator),
        sweep=omega_from_equator + omega_to_equator,
        turn_rate=F.try_divide(
            north_component_end, F.sin(sigma_from_equator + sigma_to_equator)
        ),
    )


def _longitude_difference(arc: Column) -> Column:
    cos_sq_alpha0 = 1 - arc.heading * arc.heading
    c = cos_sq_alpha0 * (FLATTENING / 16) * (4 + FLATTENING * (4 - 3 * cos_sq_alpha0))
    periodic_term = arc.middle + c * F.cos(arc.angle) * (
        2 * arc.middle * arc.middle - 1
    )
    correction = arc.angle + c * F.sin(arc.angle) * periodic_term
    return arc.sweep - (1 - c) * FLATTENING * arc.heading * correction


def _arc_length_km(arc: Column) -> Column:
    u2 = (1 - arc.heading**2) * _SECOND_ECCENTRICITY_SQUARED
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    sin_sigma = F.sin(arc.angle)
    cos_2sigma_m = arc.middle
    third_order = (
        b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    second_order = b / 4 * (F.cos(arc.angle) * (2 * cos_2sigma_m**2 - 1) - third_order)
    return (
        _POLAR_RADIUS_KM
        * a
        * (arc.angle - b * sin_sigma * (cos_2sigma_m + second_order))
    )
