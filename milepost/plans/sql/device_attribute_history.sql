WITH ticks AS (
    SELECT device_id, ts, max(struct_pack(make, model, model_year, fuel_type)) AS vehicle
    FROM (SELECT device_id, ts, make, model, model_year, fuel_type FROM vehicle_data)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY device_id, ts
), changes AS (
    SELECT * FROM ticks
    QUALIFY vehicle IS DISTINCT FROM lag(vehicle) OVER (PARTITION BY device_id ORDER BY ts)
)
SELECT device_id, ts AS valid_from,
       lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS valid_to, vehicle.*
FROM changes
