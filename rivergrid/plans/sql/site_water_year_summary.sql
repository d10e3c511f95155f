-- Per site and water year: days with a usable mean, their mean and maximum, over distinct rows.
WITH r AS (SELECT DISTINCT * FROM temp_obs),
u AS (SELECT * FROM r WHERE mean_temp_c IS NOT NULL AND NOT (CAST(mean_temp_c AS VARCHAR) IN ('nan', '-nan')) AND mean_temp_c BETWEEN -50 AND 50)
SELECT site_id, CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year,
       count(DISTINCT date) AS n_days, avg(mean_temp_c) AS mean_temp_c, max(mean_temp_c) AS max_temp_c
FROM u GROUP BY 1, 2
