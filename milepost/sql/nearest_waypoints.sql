-- Each stored position with the nearest of all waypoints.
SELECT p.latitude, p.longitude, waypoint_no,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(w.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(w.latitude))
             * pow(sin(radians(w.longitude - p.longitude) / 2), 2)
       ))) AS distance_km
FROM (SELECT DISTINCT latitude, longitude FROM {{coordinates}} WHERE is_valid) AS p,
     {{waypoints}} AS w
QUALIFY row_number() OVER (
    PARTITION BY p.latitude, p.longitude ORDER BY distance_km, waypoint_no
) = 1
