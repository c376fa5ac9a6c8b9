-- Each message with the fields of all five feeds. A field of the wrong JSON type is null.
WITH typed AS (
    SELECT *,
           object ->> 'timestamp' AS time_text,
           MAP(names, [
               CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN item::VARCHAR::DOUBLE END
               FOR item IN [object -> name FOR name IN names]
           ]) AS numbers
    FROM {{message_objects}},
         (SELECT ['speed', 'temperature', 'humidity', 'precipitation', 'windSpeed',
                  'airQualityIndex'] AS names)
)
SELECT topic, partition_no, msg_offset, broker_ts, msg_value, object,
       object ->> 'id' AS id,
       object ->> 'deviceId' AS device_id,
       CASE
           WHEN json_type(object, 'timestamp') IN ('BIGINT', 'UBIGINT')
               THEN try(to_timestamp(time_text::BIGINT))
           WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
               THEN TRY_CAST(time_text AS TIMESTAMP) AT TIME ZONE 'UTC'
           WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
               THEN TRY_CAST(time_text AS TIMESTAMPTZ)
       END AS ts,
       object ->> 'location' AS location,
       numbers['speed'] AS speed,
       object ->> 'direction' AS direction,
       object ->> 'make' AS make,
       object ->> 'model' AS model,
       CASE WHEN json_type(object, 'year') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(object ->> 'year' AS INTEGER) END AS model_year,
       object ->> 'fuelType' AS fuel_type,
       object ->> 'vehicleType' AS vehicle_type,
       object ->> 'cameraId' AS camera_id,
       object ->> 'snapshot' AS snapshot,
       numbers['temperature'] AS temperature,
       numbers['humidity'] AS humidity,
       object ->> 'weatherCondition' AS weather_condition,
       numbers['precipitation'] AS precipitation,
       numbers['windSpeed'] AS wind_speed,
       numbers['airQualityIndex'] AS air_quality_index,
       object ->> 'incidentId' AS incident_id,
       object ->> 'incidentType' AS incident_type,
       object ->> 'incidentStatus' AS incident_status,
       object ->> 'severity' AS severity,
       object ->> 'description' AS description
FROM typed
