-- Per surveyed segment: days with a present temperature and with a present discharge, and shares of the record.
WITH td AS (SELECT seg_id_nat, count(DISTINCT date) AS n FROM temp_obs
            WHERE mean_temp_c IS NOT NULL AND NOT (CAST(mean_temp_c AS VARCHAR) IN ('nan', '-nan')) GROUP BY 1),
fd AS (SELECT seg_id_nat, count(DISTINCT date) AS n FROM flow_obs
       WHERE discharge_cms IS NOT NULL AND NOT (CAST(discharge_cms AS VARCHAR) IN ('nan', '-nan')) GROUP BY 1)
SELECT r.seg_id_nat, coalesce(td.n, 0) AS temp_days, coalesce(fd.n, 0) AS flow_days,
       coalesce(td.n, 0) / 3653.0 AS temp_share, coalesce(fd.n, 0) / 3653.0 AS flow_share
FROM reaches r LEFT JOIN td USING (seg_id_nat) LEFT JOIN fd USING (seg_id_nat)
