-- Per rule on non-repeated model keys: present, blanked below/above, filled and remaining nulls.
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
), r AS (
  SELECT 'seg_tave_water' AS variable, count(*) AS n_rows, count(seg_tave_water) AS n_present,
         count(*) FILTER (WHERE seg_tave_water < -50) AS n_below, count(*) FILTER (WHERE seg_tave_water > 50) AS n_above,
         0 AS n_filled,
         count(*) FILTER (WHERE seg_tave_water IS NULL OR seg_tave_water < -50 OR seg_tave_water > 50) AS n_null_after
  FROM clean
  UNION ALL
  SELECT 'seg_tave_gw', count(*), count(seg_tave_gw), count(*) FILTER (WHERE seg_tave_gw < 0),
         count(*) FILTER (WHERE seg_tave_gw > 50),
         CASE WHEN count(*) FILTER (WHERE seg_tave_gw BETWEEN 0 AND 50) > 0
              THEN count(*) FILTER (WHERE seg_tave_gw IS NULL OR seg_tave_gw < 0 OR seg_tave_gw > 50) ELSE 0 END,
         CASE WHEN count(*) FILTER (WHERE seg_tave_gw BETWEEN 0 AND 50) > 0
              THEN 0 ELSE count(*) FILTER (WHERE seg_tave_gw IS NULL OR seg_tave_gw < 0 OR seg_tave_gw > 50) END
  FROM clean
  UNION ALL
  SELECT 'seg_tave_upstream', count(*), count(seg_tave_upstream), count(*) FILTER (WHERE seg_tave_upstream < -10),
         count(*) FILTER (WHERE seg_tave_upstream > 50),
         count(*) FILTER (WHERE (seg_tave_upstream IS NULL OR seg_tave_upstream < -10 OR seg_tave_upstream > 50) AND has_fill),
         count(*) FILTER (WHERE (seg_tave_upstream IS NULL OR seg_tave_upstream < -10 OR seg_tave_upstream > 50) AND NOT has_fill)
  FROM (SELECT *, count(*) FILTER (WHERE seg_tave_upstream BETWEEN -10 AND 50) OVER (PARTITION BY date) > 0 AS has_fill FROM clean)
)
SELECT variable, n_rows, n_present, n_below, n_above, CAST(n_filled AS BIGINT) AS n_filled, n_null_after FROM r
