-- Profile of the cleaned model table: rows, quartiles and missing values per column.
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
)
, rows AS (
  SELECT 'date' AS column_name, 0 AS position, (SELECT count(*) FROM panel) AS n_rows,
         CAST(NULL AS DOUBLE) AS q0, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50,
         CAST(NULL AS DOUBLE) AS q75, CAST(NULL AS DOUBLE) AS q100,
         strftime(min(date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(date), '%Y-%m-%d %H:%M:%S') AS max_value,
         count(*) FILTER (WHERE date IS NULL) AS n_missing
  FROM panel
  UNION ALL
  SELECT 'seg_tave_air', 1, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE seg_tave_air IS NULL)
  FROM (SELECT quantile_cont(seg_tave_air, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
  UNION ALL
  SELECT 'seg_rain', 2, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE seg_rain IS NULL)
  FROM (SELECT quantile_cont(seg_rain, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
  UNION ALL
  SELECT 'seg_outflow', 3, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE seg_outflow IS NULL)
  FROM (SELECT quantile_cont(seg_outflow, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
  UNION ALL
  SELECT 'seg_tave_gw', 4, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE seg_tave_gw IS NULL)
  FROM (SELECT quantile_cont(seg_tave_gw, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
  UNION ALL
  SELECT 'seg_tave_upstream', 5, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE seg_tave_upstream IS NULL)
  FROM (SELECT quantile_cont(seg_tave_upstream, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
  UNION ALL
  SELECT 'seg_tave_water', 6, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE seg_tave_water IS NULL)
  FROM (SELECT quantile_cont(seg_tave_water, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
  UNION ALL
  SELECT 'seg_width', 7, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE seg_width IS NULL)
  FROM (SELECT quantile_cont(seg_width, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
  UNION ALL
  SELECT 'seg_width_mean', 8, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE seg_width_mean IS NULL)
  FROM (SELECT quantile_cont(seg_width_mean, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
)
SELECT column_name, CAST(position AS INTEGER) AS position, n_rows, q0, q25, q50, q75, q100, min_value, max_value,
       n_missing, CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * n_missing / n_rows END AS pct_missing
FROM rows
