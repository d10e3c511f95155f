-- Per segment and year: full weeks of daily maxima, the warmest of them and its first day.
WITH d AS (SELECT seg_id_nat, CAST(date AS DATE) AS day, max(max_temp_c) AS top FROM temp_obs
           WHERE seg_id_nat IS NOT NULL AND NOT (CAST(max_temp_c AS VARCHAR) IN ('nan', '-nan')) AND max_temp_c BETWEEN -50 AND 50 GROUP BY 1, 2),
w AS (SELECT a.seg_id_nat, a.day, avg(b.top) AS week_c FROM d a
      JOIN d b ON b.seg_id_nat = a.seg_id_nat AND b.day BETWEEN a.day AND a.day + 6 AND year(b.day) = year(a.day)
      GROUP BY 1, 2 HAVING count(*) = 7),
m AS (SELECT *, max(week_c) OVER (PARTITION BY seg_id_nat, year(day)) AS best FROM w)
SELECT seg_id_nat, CAST(year(day) AS INTEGER) AS year, count(*) AS n_weeks, max(week_c) AS max_week_c,
       CAST(min(day) FILTER (WHERE week_c >= best - 1e-9) AS TIMESTAMP) AS first_day
FROM m GROUP BY 1, 2
