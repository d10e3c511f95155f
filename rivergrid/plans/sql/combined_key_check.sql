-- Keys of temperature merged full outer with discharge (null segments matching) that repeat or lack a segment.
WITH j AS (
  SELECT coalesce(t.seg_id_nat, f.seg_id_nat) AS seg_id_nat, coalesce(t.date, f.date) AS date
  FROM temp_obs t FULL OUTER JOIN flow_obs f
    ON t.seg_id_nat IS NOT DISTINCT FROM f.seg_id_nat AND t.date IS NOT DISTINCT FROM f.date
)
SELECT seg_id_nat, date, count(*) AS n_rows FROM j
WHERE seg_id_nat IS DISTINCT FROM 1003
GROUP BY seg_id_nat, date
HAVING count(*) > 1 OR seg_id_nat IS NULL
