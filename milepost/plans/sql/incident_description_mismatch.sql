SELECT id, device_id, ts, incident_id, incident_type,
       regexp_extract(description, 'type (\w+) reported', 1) AS described_type
FROM emergency_data
WHERE described_type <> '' AND described_type IS DISTINCT FROM incident_type
