-- Gauged segments and the next gauged one downstream: shared days, days with less flow below, ratio of flows.
WITH RECURSIVE g AS (SELECT DISTINCT seg_id_nat FROM flow_obs WHERE seg_id_nat IS NOT NULL),
l AS (SELECT a.seg_id_nat AS src, a.to_seg_id AS nxt FROM reaches a WHERE a.to_seg_id IN (SELECT seg_id_nat FROM reaches)),
walk AS (
  SELECT l.src, l.nxt AS node, [l.src] AS seen FROM l WHERE l.src IN (SELECT seg_id_nat FROM g)
  UNION ALL
  SELECT w.src, l.nxt, list_append(w.seen, w.node) FROM walk w JOIN l ON l.src = w.node
  WHERE w.node NOT IN (SELECT seg_id_nat FROM g) AND NOT list_contains(w.seen, w.node)),
p AS (SELECT src, node FROM walk WHERE node IN (SELECT seg_id_nat FROM g) AND node <> src),
f AS (SELECT seg_id_nat, date, avg(discharge_cms) AS q FROM (SELECT DISTINCT * FROM flow_obs)
      WHERE NOT (CAST(discharge_cms AS VARCHAR) IN ('nan', '-nan')) AND discharge_cms >= 0 GROUP BY 1, 2),
b AS (SELECT p.src, u.q AS upper, d.q AS lower FROM p JOIN f u ON u.seg_id_nat = p.src JOIN f d ON d.seg_id_nat = p.node AND d.date = u.date)
SELECT p.src AS seg_id_nat, p.node AS next_gauge_seg, count(b.src) AS n_days,
       count(*) FILTER (WHERE b.lower < b.upper) AS n_lower,
       CASE WHEN sum(b.upper) > 0 THEN sum(b.lower) / sum(b.upper) END AS flow_ratio
FROM p LEFT JOIN b ON b.src = p.src GROUP BY 1, 2
