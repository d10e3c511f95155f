-- Per delivered table: rows, distinct rows, copies and keys held by more than one distinct row.
WITH m AS (SELECT DISTINCT * FROM model_daily), t AS (SELECT DISTINCT * FROM temp_obs), f AS (SELECT DISTINCT * FROM flow_obs)
SELECT 'model_daily' AS table_name, (SELECT count(*) FROM model_daily) AS n_rows, (SELECT count(*) FROM m) AS n_distinct_rows,
       (SELECT count(*) FROM model_daily) - (SELECT count(*) FROM m) AS n_copies,
       (SELECT count(*) FROM (SELECT 1 FROM m WHERE seg_id_nat IS NOT NULL AND "time" IS NOT NULL GROUP BY seg_id_nat, "time" HAVING count(*) > 1)) AS n_repeated_keys
UNION ALL
SELECT 'temp_obs', (SELECT count(*) FROM temp_obs), (SELECT count(*) FROM t), (SELECT count(*) FROM temp_obs) - (SELECT count(*) FROM t),
       (SELECT count(*) FROM (SELECT 1 FROM t WHERE seg_id_nat IS NOT NULL AND date IS NOT NULL GROUP BY seg_id_nat, date HAVING count(*) > 1))
UNION ALL
SELECT 'flow_obs', (SELECT count(*) FROM flow_obs), (SELECT count(*) FROM f), (SELECT count(*) FROM flow_obs) - (SELECT count(*) FROM f),
       (SELECT count(*) FROM (SELECT 1 FROM f WHERE seg_id_nat IS NOT NULL AND date IS NOT NULL GROUP BY seg_id_nat, date HAVING count(*) > 1))
