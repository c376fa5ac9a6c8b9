SELECT id, device_id, incident_id, incident_type, ts, location, incident_status, severity,
       description
FROM {{decoded_messages}}
WHERE topic = 'emergency_data'
