-- Model grids with only water temperature checked against [-90, 50]; outlet kept, nothing filled.
WITH raw AS (
  SELECT seg_id_nat, "time" AS date,
         CASE WHEN (CAST(seg_tave_air AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_air END AS seg_tave_air,
         CASE WHEN (CAST(seg_rain AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_rain END AS seg_rain,
         CASE WHEN (CAST(seg_outflow AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_outflow END AS seg_outflow,
         CASE WHEN (CAST(seg_tave_gw AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_gw END AS seg_tave_gw,
         CASE WHEN (CAST(seg_tave_upstream AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_upstream END AS seg_tave_upstream,
         CASE WHEN (CAST(seg_tave_water AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_water END AS seg_tave_water,
         CASE WHEN (CAST(seg_width AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_width END AS seg_width
  FROM model_daily
), counted AS (SELECT *, count(*) OVER (PARTITION BY seg_id_nat, date) AS n FROM raw),
panel AS (
  SELECT seg_id_nat, date, seg_tave_air, seg_rain, seg_outflow, seg_tave_gw, seg_tave_upstream,
         CASE WHEN seg_tave_water < -90 OR seg_tave_water > 50 THEN NULL ELSE seg_tave_water END AS seg_tave_water,
         seg_width
  FROM counted WHERE n = 1 AND seg_id_nat IS NOT NULL AND date IS NOT NULL
), members AS (
  SELECT DISTINCT subset, CAST(seg_id_nat AS BIGINT) AS seg_id_nat
  FROM subset_members WHERE seg_id_nat = floor(seg_id_nat)
), fanned AS (
  SELECT 'full' AS subset, seg_id_nat, date FROM panel
  UNION ALL
  SELECT m.subset, p.seg_id_nat, p.date FROM panel p JOIN members m USING (seg_id_nat)
), segs AS (SELECT DISTINCT subset, seg_id_nat FROM fanned),
dates AS (SELECT DISTINCT subset, date FROM fanned)
SELECT s.subset, s.seg_id_nat, d.date, p.seg_tave_air, p.seg_rain, p.seg_outflow, p.seg_tave_gw, p.seg_tave_upstream, p.seg_tave_water, p.seg_width
FROM segs s JOIN dates d ON s.subset = d.subset
LEFT JOIN panel p ON p.seg_id_nat = s.seg_id_nat AND p.date = d.date
