-- Per segment and day over distinct rows: mean non-negative discharge, gauges and present values.
WITH r AS (
  SELECT DISTINCT seg_id_nat, site_id, date, CASE WHEN (CAST(discharge_cms AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE discharge_cms END AS q
  FROM flow_obs WHERE seg_id_nat IS NOT NULL
), m AS (SELECT seg_id_nat, site_id, date, CASE WHEN q < 0 THEN NULL ELSE q END AS q FROM r)
SELECT seg_id_nat, date, avg(q) AS discharge_cms, count(DISTINCT site_id) AS n_gauges, count(q) AS n_present
FROM m GROUP BY seg_id_nat, date
