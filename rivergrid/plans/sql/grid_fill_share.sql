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
  SELECT 'full' AS subset, seg_id_nat, date FROM panel
  UNION ALL
  SELECT m.subset, p.seg_id_nat, p.date FROM panel p JOIN members m USING (seg_id_nat)
), segs AS (SELECT DISTINCT subset, seg_id_nat FROM fanned),
dates AS (SELECT DISTINCT subset, date FROM fanned),
grid AS (
SELECT s.subset, p.seg_tave_air, p.seg_rain, p.seg_outflow, p.seg_tave_gw, p.seg_tave_upstream,
       p.seg_tave_water, p.seg_width, p.seg_width_mean
FROM segs s JOIN dates d ON s.subset = d.subset
LEFT JOIN panel p ON p.seg_id_nat = s.seg_id_nat AND p.date = d.date
), names AS (SELECT 'full' AS subset UNION SELECT DISTINCT subset FROM subset_members),
long AS (
  UNPIVOT (SELECT subset, count(*) AS n_cells, count(seg_tave_air) AS seg_tave_air, count(seg_rain) AS seg_rain,
                  count(seg_outflow) AS seg_outflow, count(seg_tave_gw) AS seg_tave_gw,
                  count(seg_tave_upstream) AS seg_tave_upstream, count(seg_tave_water) AS seg_tave_water,
                  count(seg_width) AS seg_width, count(seg_width_mean) AS seg_width_mean
           FROM grid GROUP BY subset)
  ON seg_tave_air, seg_rain, seg_outflow, seg_tave_gw, seg_tave_upstream, seg_tave_water, seg_width, seg_width_mean
  INTO NAME variable VALUE n_present
), vars AS (SELECT unnest(['seg_tave_air', 'seg_rain', 'seg_outflow', 'seg_tave_gw', 'seg_tave_upstream',
                          'seg_tave_water', 'seg_width', 'seg_width_mean']) AS variable)
SELECT n.subset, v.variable, coalesce(l.n_cells, 0) AS n_cells, coalesce(l.n_present, 0) AS n_present,
       CASE WHEN coalesce(l.n_cells, 0) = 0 THEN NULL ELSE l.n_present / l.n_cells END AS share
FROM names n CROSS JOIN vars v LEFT JOIN long l ON l.subset = n.subset AND l.variable = v.variable
