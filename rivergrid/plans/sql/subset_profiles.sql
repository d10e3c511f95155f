-- Per subset and column of the cleaned model table (before densifying): rows, quartiles, missing values.
WITH raw AS (
  SELECT seg_id_nat, "time" AS date,
         CASE WHEN (CAST(seg_tave_air AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_air END AS seg_tave_air,
         CASE WHEN (CAST(seg_rain AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_rain END AS seg_rain,
         CASE WHEN (CAST(seg_outflow AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_outflow END AS seg_outflow,
         CASE WHEN (CAST(seg_tave_gw AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_gw END AS seg_tave_gw,
         CASE WHEN (CAST(seg_tave_upstream AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_upstream END AS seg_tave_upstream,
         CASE WHEN (CAST(seg_tave_water AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_water END AS seg_tave_water,
         CASE WHEN (CAST(seg_width AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_width END AS seg_width
  FROM model_daily WHERE seg_id_nat IS DISTINCT FROM 1003
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY seg_id_nat, date) AS n FROM raw
), clean AS (
  SELECT * EXCLUDE (n) FROM counted WHERE n = 1 AND seg_id_nat IS NOT NULL AND date IS NOT NULL
), masked AS (
  SELECT seg_id_nat, date, seg_tave_air, seg_rain, seg_outflow,
         CASE WHEN seg_tave_gw < 0 OR seg_tave_gw > 50 THEN NULL ELSE seg_tave_gw END AS seg_tave_gw,
         CASE WHEN seg_tave_upstream < -10 OR seg_tave_upstream > 50 THEN NULL ELSE seg_tave_upstream END AS seg_tave_upstream,
         CASE WHEN seg_tave_water < -50 OR seg_tave_water > 50 THEN NULL ELSE seg_tave_water END AS seg_tave_water,
         seg_width
  FROM clean
), panel AS (
  SELECT seg_id_nat, date, seg_tave_air, seg_rain, seg_outflow,
         coalesce(seg_tave_gw, (SELECT avg(seg_tave_gw) FROM masked)) AS seg_tave_gw,
         coalesce(seg_tave_upstream, avg(seg_tave_upstream) OVER (PARTITION BY date)) AS seg_tave_upstream,
         seg_tave_water, seg_width,
         avg(seg_width) OVER (PARTITION BY seg_id_nat) AS seg_width_mean
  FROM masked
), members AS (
  SELECT DISTINCT subset, CAST(seg_id_nat AS BIGINT) AS seg_id_nat
  FROM subset_members WHERE seg_id_nat = floor(seg_id_nat)
), fanned AS (
  SELECT 'full' AS subset, * FROM panel
  UNION ALL
  SELECT m.subset, p.* FROM panel p JOIN members m USING (seg_id_nat)
), sub AS (SELECT * FROM fanned), per AS (
  SELECT subset, 'seg_tave_air' AS column_name, count(*) AS n_rows,
         quantile_cont(seg_tave_air, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q, count(*) FILTER (WHERE seg_tave_air IS NULL) AS n_missing
  FROM sub GROUP BY subset
  UNION ALL
  SELECT subset, 'seg_rain' AS column_name, count(*) AS n_rows,
         quantile_cont(seg_rain, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q, count(*) FILTER (WHERE seg_rain IS NULL) AS n_missing
  FROM sub GROUP BY subset
  UNION ALL
  SELECT subset, 'seg_outflow' AS column_name, count(*) AS n_rows,
         quantile_cont(seg_outflow, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q, count(*) FILTER (WHERE seg_outflow IS NULL) AS n_missing
  FROM sub GROUP BY subset
  UNION ALL
  SELECT subset, 'seg_tave_gw' AS column_name, count(*) AS n_rows,
         quantile_cont(seg_tave_gw, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q, count(*) FILTER (WHERE seg_tave_gw IS NULL) AS n_missing
  FROM sub GROUP BY subset
  UNION ALL
  SELECT subset, 'seg_tave_upstream' AS column_name, count(*) AS n_rows,
         quantile_cont(seg_tave_upstream, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q, count(*) FILTER (WHERE seg_tave_upstream IS NULL) AS n_missing
  FROM sub GROUP BY subset
  UNION ALL
  SELECT subset, 'seg_tave_water' AS column_name, count(*) AS n_rows,
         quantile_cont(seg_tave_water, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q, count(*) FILTER (WHERE seg_tave_water IS NULL) AS n_missing
  FROM sub GROUP BY subset
  UNION ALL
  SELECT subset, 'seg_width' AS column_name, count(*) AS n_rows,
         quantile_cont(seg_width, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q, count(*) FILTER (WHERE seg_width IS NULL) AS n_missing
  FROM sub GROUP BY subset
  UNION ALL
  SELECT subset, 'seg_width_mean' AS column_name, count(*) AS n_rows,
         quantile_cont(seg_width_mean, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q, count(*) FILTER (WHERE seg_width_mean IS NULL) AS n_missing
  FROM sub GROUP BY subset
)
SELECT subset, column_name, n_rows, q[1] AS q0, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS q100, n_missing,
       100.0 * n_missing / n_rows AS pct_missing
FROM per
