SELECT device_id, ts, id, location, speed, direction
FROM vehicle_data
WHERE device_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY ts DESC, id DESC NULLS LAST, location DESC NULLS LAST, speed DESC NULLS LAST,
             direction DESC NULLS LAST
) = 1
