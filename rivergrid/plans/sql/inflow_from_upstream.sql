-- Flow and flow-weighted temperature of the segments that drain directly into each segment.
WITH days AS (
  SELECT DISTINCT seg_id_nat, "time" AS date,
         CASE WHEN CAST(seg_outflow AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE seg_outflow END AS flow,
         CASE WHEN CAST(seg_tave_water AS VARCHAR) NOT IN ('nan', '-nan') AND seg_tave_water BETWEEN -50 AND 50 THEN seg_tave_water END AS water,
         CASE WHEN CAST(seg_tave_upstream AS VARCHAR) NOT IN ('nan', '-nan') AND seg_tave_upstream BETWEEN -10 AND 50 THEN seg_tave_upstream END AS delivered_temp_c
  FROM model_daily
), feeders AS (
  SELECT to_seg_id AS seg_id_nat, seg_id_nat AS feeder FROM reaches WHERE to_seg_id <> seg_id_nat
), usable AS (
  SELECT * FROM days WHERE flow >= 0 AND flow < 'inf'::DOUBLE AND water IS NOT NULL
)
SELECT d.seg_id_nat, d.date, count(u.seg_id_nat) AS n_feeders, count(*) - count(u.seg_id_nat) AS n_missing,
       sum(u.flow) AS inflow_cms, CASE WHEN sum(u.flow) > 0 THEN sum(u.flow * u.water) / sum(u.flow) END AS inflow_temp_c,
       any_value(d.delivered_temp_c) AS delivered_temp_c
FROM days d JOIN feeders f USING (seg_id_nat) LEFT JOIN usable u ON u.seg_id_nat = f.feeder AND u.date = d.date
GROUP BY d.seg_id_nat, d.date
