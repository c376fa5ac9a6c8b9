SELECT *, (rank() OVER daily)::INTEGER AS speed_rank,
       (dense_rank() OVER daily)::INTEGER AS dense_speed_rank
FROM (
    SELECT timezone('UTC', ts)::DATE AS event_date, device_id, max(speed) AS top_speed
    FROM {{vehicle_speeds}}
    GROUP BY ALL
)
WINDOW daily AS (PARTITION BY event_date ORDER BY top_speed DESC)
