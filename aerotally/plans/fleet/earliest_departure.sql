SELECT plane, min(departs) AS departs FROM {{upcoming_legs}} GROUP BY plane
