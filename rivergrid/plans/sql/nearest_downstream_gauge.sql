-- Per surveyed segment: the nearest gauged segment at or below it, ties to the smaller id.
WITH g AS (SELECT DISTINCT seg_id_nat AS g FROM flow_obs WHERE seg_id_nat IS NOT NULL),
cand AS (
  SELECT seg_id_nat, seg_id_nat AS g, 0.0 AS d FROM reaches
  UNION ALL
  SELECT from_seg, to_seg, distance_m FROM reach_distances WHERE distance_m > 0 AND distance_m < 'Infinity'::DOUBLE
), best AS (
  SELECT seg_id_nat, arg_min(g, (d, g)) AS gauge_seg_id, min(d) AS distance_m
  FROM cand WHERE g IN (SELECT g FROM g) GROUP BY 1
)
SELECT r.seg_id_nat, b.gauge_seg_id, b.distance_m FROM reaches r LEFT JOIN best b USING (seg_id_nat)
