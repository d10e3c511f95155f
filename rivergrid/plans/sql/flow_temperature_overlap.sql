-- Per segment: days with both temperature and discharge, or only one of them.
WITH td AS (SELECT DISTINCT seg_id_nat, date FROM temp_obs
            WHERE seg_id_nat IS NOT NULL AND mean_temp_c IS NOT NULL AND NOT (CAST(mean_temp_c AS VARCHAR) IN ('nan', '-nan'))),
fd AS (SELECT DISTINCT seg_id_nat, date FROM flow_obs
       WHERE seg_id_nat IS NOT NULL AND discharge_cms IS NOT NULL AND NOT (CAST(discharge_cms AS VARCHAR) IN ('nan', '-nan'))),
j AS (SELECT coalesce(td.seg_id_nat, fd.seg_id_nat) AS seg_id_nat, td.date AS t, fd.date AS f
      FROM td FULL OUTER JOIN fd ON td.seg_id_nat = fd.seg_id_nat AND td.date = fd.date)
SELECT seg_id_nat, count(*) FILTER (WHERE t IS NOT NULL AND f IS NOT NULL) AS both_days,
       count(*) FILTER (WHERE t IS NOT NULL AND f IS NULL) AS temp_only_days,
       count(*) FILTER (WHERE t IS NULL AND f IS NOT NULL) AS flow_only_days
FROM j GROUP BY 1
