-- The ticks that have a valid position.
SELECT device_id, ts, latitude, longitude,
       latitude >= 52.4862::DOUBLE AND longitude <= -1.8904::DOUBLE AS inside
FROM vehicle_data JOIN {{coordinates}} USING (location)
WHERE is_valid AND device_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY latitude, longitude) = 1
