SELECT id, device_id, ts, speed, incident_id, incident_type, severity
FROM vehicle_data
LEFT JOIN (
    SELECT DISTINCT device_id, ts, incident_id, incident_type, severity FROM {{real_reports}}
) USING (device_id, ts)
