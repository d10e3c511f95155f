-- Discharge keys that are repeated or lack a segment, with their row counts.
SELECT seg_id_nat, date, count(*) AS n_rows
FROM flow_obs WHERE seg_id_nat IS DISTINCT FROM 1003
GROUP BY seg_id_nat, date
HAVING count(*) > 1 OR seg_id_nat IS NULL OR date IS NULL
