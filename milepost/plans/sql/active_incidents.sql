WITH latest AS (
    SELECT incident_id, ts, incident_type, severity, device_id, location
    FROM {{real_reports}}
    WHERE incident_status = 'Active' AND incident_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY incident_id
        ORDER BY ts DESC, incident_type DESC, severity DESC NULLS LAST, device_id DESC NULLS LAST,
                 location DESC NULLS LAST
    ) = 1
)
SELECT * FROM latest
ANTI JOIN {{real_reports}} AS later
    ON later.incident_id = latest.incident_id AND later.incident_status = 'Resolved'
   AND later.ts >= latest.ts
