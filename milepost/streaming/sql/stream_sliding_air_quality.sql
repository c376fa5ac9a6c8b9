SELECT time_bucket(INTERVAL 30 MINUTE, ts, 'UTC') - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       weather_condition, count(*) AS readings,
       avg(air_quality_index) FILTER (air_quality_index BETWEEN 0 AND 500) AS mean_air_quality,
       max(air_quality_index) FILTER (air_quality_index BETWEEN 0 AND 500) AS max_air_quality
FROM weather_data, unnest([0, 30]) AS starts(earlier)
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(ts) FROM weather_data)
GROUP BY ALL
