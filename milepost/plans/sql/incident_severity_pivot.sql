SELECT timezone('UTC', ts)::DATE AS event_date, incident_type,
       count(*) FILTER (severity = 'Low') AS low_reports,
       count(*) FILTER (severity = 'Medium') AS medium_reports,
       count(*) FILTER (severity = 'High') AS high_reports,
       count(*) - low_reports - medium_reports - high_reports AS other_reports
FROM (SELECT DISTINCT * FROM {{real_reports}} WHERE ts IS NOT NULL)
GROUP BY event_date, incident_type
