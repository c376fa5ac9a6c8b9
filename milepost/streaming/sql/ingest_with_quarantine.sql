WITH checked AS (
    SELECT *,
           [if(ts IS NULL, 'timestamp', NULL)] || CASE topic
               WHEN 'vehicle_data'
                   THEN [if(speed IS NULL, 'speed', NULL), if(model_year IS NULL, 'year', NULL)]
               WHEN 'gps_data' THEN [if(speed IS NULL, 'speed', NULL)]
               WHEN 'weather_data' THEN [
                   if(temperature IS NULL, 'temperature', NULL),
                   if(humidity IS NULL, 'humidity', NULL),
                   if(precipitation IS NULL, 'precipitation', NULL),
                   if(wind_speed IS NULL, 'windSpeed', NULL),
                   if(air_quality_index IS NULL, 'airQualityIndex', NULL)
               ]
               ELSE []
           END AS unread_fields
    FROM {{decoded_messages}}
)
SELECT topic, partition_no, msg_offset,
       CASE
           WHEN topic NOT IN (
               'vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data'
           ) THEN 'unknown_topic'
           WHEN msg_value IS NULL OR regexp_full_match(try(decode(msg_value)), '\s*') THEN 'empty'
           WHEN object IS NULL THEN 'not_json'
           WHEN list_bool_or([json_type(object, name) <> 'NULL' FOR name IN unread_fields])
               THEN 'wrong_type'
           WHEN id IS NULL OR ts IS NULL THEN 'missing_required'
           ELSE 'ok'
       END AS verdict
FROM checked
