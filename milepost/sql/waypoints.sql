-- The planned route.
SELECT k::INTEGER AS waypoint_no,
       51.5074::DOUBLE + (52.4862::DOUBLE - 51.5074::DOUBLE) * k / 100 AS latitude,
       -0.1278::DOUBLE + (-1.8904::DOUBLE + 0.1278::DOUBLE) * k / 100 AS longitude
FROM range(101) AS numbers(k)
