WITH ticks AS (
    SELECT device_id, ts, max(speed) FILTER (isfinite(speed)) AS speed
    FROM (SELECT * FROM vehicle_data UNION ALL SELECT * FROM {{ingest_vehicle_feed}})
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY device_id, ts
)
SELECT device_id, timezone('UTC', ts)::DATE AS event_date, count(*) AS ticks,
       min(ts) AS first_ts, max(ts) AS last_ts, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM ticks
GROUP BY ALL
