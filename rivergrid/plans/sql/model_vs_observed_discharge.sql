-- Per segment: matched days, bias and RMSE of the model against observations (copies once, differing model rows left out).
WITH md AS (SELECT DISTINCT * FROM model_daily),
mk AS (SELECT seg_id_nat, "time" AS date, any_value(CASE WHEN (CAST(seg_outflow AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_outflow END) AS model FROM md GROUP BY 1, 2 HAVING count(*) = 1),
od AS (SELECT DISTINCT * FROM flow_obs WHERE seg_id_nat IS NOT NULL),
ok AS (SELECT seg_id_nat, date, avg(discharge_cms) AS observed FROM od
       WHERE discharge_cms IS NOT NULL AND NOT (CAST(discharge_cms AS VARCHAR) IN ('nan', '-nan')) AND discharge_cms >= 0 GROUP BY 1, 2),
p AS (SELECT mk.seg_id_nat, model - observed AS diff FROM mk JOIN ok USING (seg_id_nat, date) WHERE model IS NOT NULL)
SELECT seg_id_nat, count(*) AS n_pairs, avg(diff) AS bias, sqrt(avg(diff * diff)) AS rmse FROM p GROUP BY 1
