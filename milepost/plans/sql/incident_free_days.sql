SELECT device_id, event_date, count(DISTINCT ts) AS ticks
FROM (SELECT *, timezone('UTC', ts)::DATE AS event_date FROM vehicle_data)
ANTI JOIN (SELECT device_id, timezone('UTC', ts)::DATE AS event_date FROM {{real_reports}})
    USING (device_id, event_date)
WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
