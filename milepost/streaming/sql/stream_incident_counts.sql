SELECT incident_type, incident_status, severity, count(*) AS reports, max(ts) AS last_ts
FROM emergency_data
GROUP BY ALL
