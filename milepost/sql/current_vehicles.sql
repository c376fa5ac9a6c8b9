-- The vehicle that each device named last.
SELECT device_id, make, model, model_year, fuel_type
FROM vehicle_data
WHERE ts IS NOT NULL AND make IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY ts DESC, make DESC, model DESC NULLS LAST, model_year DESC NULLS LAST,
             fuel_type DESC NULLS LAST
) = 1
