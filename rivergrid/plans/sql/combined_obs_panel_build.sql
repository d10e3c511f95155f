-- Dense grids of temperature merged full outer with discharge; keys repeated after the merge are set aside.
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
), members AS (
  SELECT DISTINCT subset, CAST(seg_id_nat AS BIGINT) AS seg_id_nat
  FROM subset_members WHERE seg_id_nat = floor(seg_id_nat)
), fanned AS (
  SELECT 'full' AS subset, seg_id_nat, date FROM panel
  UNION ALL
  SELECT m.subset, p.seg_id_nat, p.date FROM panel p JOIN members m USING (seg_id_nat)
), segs AS (SELECT DISTINCT subset, seg_id_nat FROM fanned),
dates AS (SELECT DISTINCT subset, date FROM fanned)
SELECT s.subset, s.seg_id_nat, d.date, p.mean_temp_c, p.discharge_cms
FROM segs s JOIN dates d ON s.subset = d.subset
LEFT JOIN panel p ON p.seg_id_nat = s.seg_id_nat AND p.date = d.date
