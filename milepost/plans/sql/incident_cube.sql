SELECT ['type_severity', 'type', 'severity', 'total'][grouping(incident_type, severity) + 1]
           AS grain,
       incident_type, severity, count(*) AS reports, count(DISTINCT incident_id) AS incidents,
       count(DISTINCT device_id) AS devices
FROM (SELECT DISTINCT * FROM emergency_data)
GROUP BY CUBE (incident_type, severity)
HAVING reports > 0
