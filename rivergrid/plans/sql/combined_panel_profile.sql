-- Profile of the merged temperature and discharge table.
WITH t AS (
  SELECT seg_id_nat, date, CASE WHEN (CAST(mean_temp_c AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE mean_temp_c END AS mean_temp_c
  FROM temp_obs WHERE seg_id_nat IS DISTINCT FROM 1003
), f AS (
  SELECT seg_id_nat, date, CASE WHEN (CAST(discharge_cms AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE discharge_cms END AS discharge_cms
  FROM flow_obs WHERE seg_id_nat IS DISTINCT FROM 1003
), j AS (
  SELECT coalesce(t.seg_id_nat, f.seg_id_nat) AS seg_id_nat, coalesce(t.date, f.date) AS date,
         t.mean_temp_c, f.discharge_cms
  FROM t FULL OUTER JOIN f ON t.seg_id_nat IS NOT DISTINCT FROM f.seg_id_nat AND t.date IS NOT DISTINCT FROM f.date
), counted AS (SELECT *, count(*) OVER (PARTITION BY seg_id_nat, date) AS n FROM j),
panel AS (
  SELECT seg_id_nat, date, mean_temp_c, CASE WHEN discharge_cms < 0 THEN NULL ELSE discharge_cms END AS discharge_cms
  FROM counted WHERE n = 1 AND seg_id_nat IS NOT NULL AND date IS NOT NULL
)
, rows AS (
  SELECT 'date' AS column_name, 0 AS position, (SELECT count(*) FROM panel) AS n_rows,
         CAST(NULL AS DOUBLE) AS q0, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50,
         CAST(NULL AS DOUBLE) AS q75, CAST(NULL AS DOUBLE) AS q100,
         strftime(min(date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(date), '%Y-%m-%d %H:%M:%S') AS max_value,
         count(*) FILTER (WHERE date IS NULL) AS n_missing
  FROM panel
  UNION ALL
  SELECT 'mean_temp_c', 1, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE mean_temp_c IS NULL)
  FROM (SELECT quantile_cont(mean_temp_c, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
  UNION ALL
  SELECT 'discharge_cms', 2, (SELECT count(*) FROM panel), q[1], q[2], q[3], q[4], q[5], NULL, NULL,
         (SELECT count(*) FROM panel WHERE discharge_cms IS NULL)
  FROM (SELECT quantile_cont(discharge_cms, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM panel)
)
SELECT column_name, CAST(position AS INTEGER) AS position, n_rows, q0, q25, q50, q75, q100, min_value, max_value,
       n_missing, CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * n_missing / n_rows END AS pct_missing
FROM rows
