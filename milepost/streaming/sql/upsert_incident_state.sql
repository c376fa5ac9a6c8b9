SELECT incident_id, min(ts) OVER incident AS first_ts, ts AS last_ts,
       incident_status, severity, incident_type,
       (min(epoch_us(ts)) FILTER (incident_status = 'Resolved') OVER incident
        - min(epoch_us(ts)) OVER incident) / 1e6 AS resolve_seconds
FROM {{real_reports}}
WHERE incident_id IS NOT NULL AND ts IS NOT NULL
WINDOW incident AS (PARTITION BY incident_id)
QUALIFY row_number() OVER (
    PARTITION BY incident_id
    ORDER BY ts DESC, incident_status DESC NULLS LAST, severity DESC NULLS LAST, incident_type DESC
) = 1
