-- Where and when each incident was first reported.
SELECT incident_id, ts, latitude, longitude
FROM {{real_reports}} JOIN {{coordinates}} USING (location)
WHERE is_valid AND incident_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY ts, latitude, longitude) = 1
