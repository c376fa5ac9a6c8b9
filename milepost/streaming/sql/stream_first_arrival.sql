SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, min(ts) FILTER (
           is_valid AND latitude >= 52.4862::DOUBLE AND longitude <= -1.8904::DOUBLE
       ) AS arrived_ts
FROM vehicle_data LEFT JOIN {{coordinates}} USING (location)
WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY device_id
