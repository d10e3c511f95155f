-- Per basin and date: segments with a present checked water temperature and their mean.
WITH raw AS (
  SELECT seg_id_nat, "time" AS date, CASE WHEN (CAST(seg_tave_water AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_water END AS w
  FROM model_daily WHERE seg_id_nat IS DISTINCT FROM 1003
), counted AS (SELECT *, count(*) OVER (PARTITION BY seg_id_nat, date) AS n FROM raw),
clean AS (SELECT seg_id_nat, date, CASE WHEN w < -50 OR w > 50 THEN NULL ELSE w END AS w
          FROM counted WHERE n = 1 AND seg_id_nat IS NOT NULL AND date IS NOT NULL)
SELECT r.basin, c.date, count(DISTINCT c.seg_id_nat) FILTER (WHERE c.w IS NOT NULL) AS n_segments, avg(c.w) AS mean_water
FROM clean c LEFT JOIN reaches r USING (seg_id_nat) GROUP BY 1, 2
