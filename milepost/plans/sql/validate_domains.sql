WITH rules(feed, column_name, allowed) AS (
    VALUES ('weather_data', 'weather_condition', ['Sunny', 'Rainy', 'Cloudy', 'Snowy']),
           ('emergency_data', 'incident_type', ['Accident', 'RoadBlock', 'Fire', 'None']),
           ('emergency_data', 'incident_status', ['Active', 'Resolved']),
           ('emergency_data', 'severity', ['Low', 'Medium', 'High'])
), cells(name, value) AS (
    SELECT 'weather_condition', weather_condition FROM weather_data
    UNION ALL SELECT 'incident_type', incident_type FROM emergency_data
    UNION ALL SELECT 'incident_status', incident_status FROM emergency_data
    UNION ALL SELECT 'severity', severity FROM emergency_data
)
SELECT feed, column_name,
       count(*) FILTER (list_contains(allowed, value)) AS valid_rows,
       count(name) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (NOT list_contains(allowed, value)) AS invalid_rows,
       count(DISTINCT value) FILTER (NOT list_contains(allowed, value)) AS invalid_values
FROM rules LEFT JOIN cells ON name = column_name
GROUP BY feed, column_name
