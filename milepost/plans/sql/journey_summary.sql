SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fixes,
       sum(if(step_seconds <= 1800, step_km, 0)) AS distance_km,
       min(ts) FILTER (inside) AS arrived_ts
FROM {{journey_fixes}}
GROUP BY device_id, journey
