SELECT (row_number() OVER (
           ORDER BY air_quality_index DESC, ts, device_id, location NULLS FIRST
       ))::INTEGER AS reading_rank, *
FROM (SELECT DISTINCT air_quality_index, ts, device_id, location FROM weather_data)
WHERE ts IS NOT NULL AND device_id IS NOT NULL AND air_quality_index BETWEEN 0 AND 500
QUALIFY reading_rank <= 100
