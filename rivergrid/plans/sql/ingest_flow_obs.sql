-- Discharge typed, NaN as null; every row kept.
SELECT seg_id_nat, site_id, date, CASE WHEN (CAST(discharge_cms AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE discharge_cms END AS discharge_cms
FROM flow_obs
