-- Model keys that are repeated or lack a segment, with their row counts.
SELECT seg_id_nat, "time" AS date, count(*) AS n_rows
FROM model_daily WHERE seg_id_nat IS DISTINCT FROM 1003
GROUP BY seg_id_nat, "time"
HAVING count(*) > 1 OR seg_id_nat IS NULL OR "time" IS NULL
