-- Vincenty's fixed-point iteration on the longitude: a different method from the job's search.
WITH RECURSIVE ends AS (
    SELECT origin, destination, 1 / 298.257223563::DOUBLE AS f,
           atan((1 - f) * tan(radians(origin_lat))) AS u1,
           atan((1 - f) * tan(radians(destination_lat))) AS u2,
           radians(((destination_lon - origin_lon) % 360 + 540) % 360 - 180) AS gap
    FROM {{route_positions}}
),
steps(origin, destination, step, sweep, tilt, angle, middle) AS (
    SELECT origin, destination, 0, gap, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM ends
    UNION ALL
    SELECT origin, destination, step + 1,
           gap + (1 - c) * f * heading
               * (arc + c * sin(arc) * (mid + c * cos(arc) * (2 * mid * mid - 1))),
           lean, arc, mid
    FROM (
        SELECT origin, destination, step, gap, f,
               atan2(sqrt(pow(cos(u2) * sin(sweep), 2)
                          + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(sweep), 2)),
                     sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(sweep)) AS arc,
               CASE WHEN arc = 0 THEN 0
                    ELSE cos(u1) * cos(u2) * sin(sweep) / sin(arc) END AS heading,
               1 - heading * heading AS lean,
               CASE WHEN lean = 0 THEN 0 ELSE cos(arc) - 2 * sin(u1) * sin(u2) / lean END AS mid,
               f / 16 * lean * (4 + f * (4 - 3 * lean)) AS c
        FROM steps JOIN ends USING (origin, destination)
        WHERE step < 20
    )
)
SELECT origin, destination,
       6378.137 * (1 - f) * a * (angle - b * sin(angle) * (middle + b / 4 * (
           cos(angle) * (2 * middle * middle - 1)
           - b / 6 * middle * (4 * pow(sin(angle), 2) - 3) * (4 * middle * middle - 3)))) AS km
FROM (
    SELECT *, tilt * (1 / pow(1 - f, 2) - 1) AS u,
           1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))) AS a,
           u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b
    FROM steps JOIN ends USING (origin, destination)
    WHERE step = 20
)
