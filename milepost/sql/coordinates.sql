-- Each stored location text that is a JSON array of two numbers, with those numbers.
SELECT location, pair[1] AS latitude, pair[2] AS longitude,
       abs(pair[1]) <= 90 AND abs(pair[2]) <= 180 AS is_valid
FROM (
    SELECT location, TRY_CAST(location AS DOUBLE[]) AS pair
    FROM (SELECT location FROM vehicle_data UNION SELECT location FROM emergency_data)
    WHERE regexp_full_match(
        regexp_replace(location, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?', '0', 'g'),
        '\s*\[\s*0\s*,\s*0\s*\]\s*'
    )
)
