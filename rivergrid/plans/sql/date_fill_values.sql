-- Per date, statistics of range-checked upstream inflow temperature over non-repeated model keys.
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
), m AS (
  SELECT date, CASE WHEN seg_tave_upstream < -10 OR seg_tave_upstream > 50 THEN NULL ELSE seg_tave_upstream END AS v FROM clean
)
SELECT date, count(*) AS n_rows, count(v) AS n_present, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       min(v) AS min, max(v) AS max, stddev_samp(v) AS std
FROM m GROUP BY date
