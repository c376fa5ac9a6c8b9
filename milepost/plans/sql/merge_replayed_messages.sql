SELECT *, 'stored' AS origin FROM gps_data
UNION ALL
SELECT id, device_id, ts, speed, direction, vehicle_type, 'inserted'
FROM {{decoded_messages}} ANTI JOIN (SELECT id FROM gps_data) USING (id)
WHERE topic = 'gps_data' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_ts, partition_no, msg_offset) = 1
