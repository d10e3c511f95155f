-- Observation rows, a null segment replaced by the only one that the site's other rows name.
WITH r AS (SELECT 'temp_obs' AS source, site_id, date, seg_id_nat, mean_temp_c AS v FROM temp_obs
           UNION ALL SELECT 'flow_obs', site_id, date, seg_id_nat, discharge_cms FROM flow_obs),
s AS (SELECT source, site_id, any_value(seg_id_nat) AS seg FROM r WHERE seg_id_nat IS NOT NULL
      GROUP BY 1, 2 HAVING count(DISTINCT seg_id_nat) = 1)
SELECT r.source, r.site_id, r.date, coalesce(r.seg_id_nat, s.seg) AS seg_id_nat,
       CASE WHEN CAST(v AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE v END AS value,
       r.seg_id_nat IS NULL AND s.seg IS NOT NULL AS recovered
FROM r LEFT JOIN s ON r.source = s.source AND r.site_id = s.site_id
