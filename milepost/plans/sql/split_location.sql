SELECT id, device_id, ts,
       CASE WHEN is_valid THEN latitude END AS latitude,
       CASE WHEN is_valid THEN longitude END AS longitude,
       CASE WHEN location IS NULL THEN 'missing'
            WHEN is_valid IS NULL THEN 'malformed'
            WHEN is_valid THEN 'ok'
            ELSE 'out_of_range' END AS location_status
FROM vehicle_data LEFT JOIN {{coordinates}} USING (location)
