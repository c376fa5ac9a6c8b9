SELECT device_id, ts, vehicle.n - coalesce(gps.n, 0) AS missing_rows, gps.n IS NULL AS is_absent
FROM (SELECT device_id, ts, count(*) AS n FROM vehicle_data GROUP BY ALL) AS vehicle
LEFT JOIN (SELECT device_id, ts, count(*) AS n FROM gps_data GROUP BY ALL) AS gps
    USING (device_id, ts)
WHERE device_id IS NOT NULL AND ts IS NOT NULL AND missing_rows > 0
