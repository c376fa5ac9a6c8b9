-- Each fix with the number of its journey.
SELECT *, count(*) FILTER (step_seconds > 1800) OVER (PARTITION BY device_id ORDER BY ts) AS journey
FROM {{steps}}
