SELECT CASE WHEN grouping(make) = 0 THEN 'model'
            WHEN grouping(fuel_type) = 0 THEN 'fuel'
            ELSE 'year' END AS grain,
       make, model, fuel_type, model_year, count(*) AS readings,
       count(DISTINCT device_id) AS devices, avg(speed) FILTER (isfinite(speed)) AS mean_speed
FROM (SELECT DISTINCT * FROM vehicle_data WHERE device_id IS NOT NULL)
GROUP BY GROUPING SETS ((make, model), (fuel_type), (model_year))
