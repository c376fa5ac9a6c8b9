SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts) AS arrival_no,
       ts, latitude, longitude
FROM (
    SELECT * FROM {{fixes}}
    QUALIFY inside AND NOT lag(inside, 1, false) OVER (PARTITION BY device_id ORDER BY ts)
)
