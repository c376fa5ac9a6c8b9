WITH marked AS (
    SELECT *, speed >= 0 AND speed < 1 AS still,
           ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 30 MINUTE AS paused
    FROM {{vehicle_speeds}}
), numbered AS (
    SELECT *,
           count(*) FILTER (paused OR NOT still) OVER (PARTITION BY device_id ORDER BY ts) AS stop
    FROM marked
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ticks,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS stop_seconds
FROM numbered
WHERE still
GROUP BY device_id, stop
HAVING ticks >= 2
