-- Square matrix bundles: per subset and axis row, the label and the three matrix rows in axis order
-- (full: ascending ids; a list: list order, first position kept), NULL where the matrix has no cell.
WITH d AS (SELECT * FROM reach_distances WHERE from_seg <> 1003 AND to_seg <> 1003),
ids AS (SELECT from_seg AS seg FROM d UNION SELECT to_seg FROM d),
full_axis AS (SELECT 'full' AS subset, seg, CAST(row_number() OVER (ORDER BY seg) - 1 AS INTEGER) AS pos FROM ids),
listed AS (SELECT subset, CAST(seg_id_nat AS BIGINT) AS seg, min(pos) AS first_pos FROM subset_members
           WHERE seg_id_nat = floor(seg_id_nat) GROUP BY 1, 2),
sub_axis AS (SELECT subset, seg, CAST(row_number() OVER (PARTITION BY subset ORDER BY first_pos) - 1 AS INTEGER) AS pos
             FROM listed WHERE seg IN (SELECT seg FROM ids)),
axes AS (SELECT * FROM full_axis UNION ALL SELECT * FROM sub_axis),
sizes AS (SELECT subset, count(*) AS n FROM axes GROUP BY 1),
cells AS (
  SELECT a.subset, a.pos AS row_pos, b.pos AS col_pos,
         CASE WHEN d.distance_m < 0 THEN 'Infinity'::DOUBLE WHEN d.distance_m = 0 THEN 0.0 ELSE d.distance_m END AS downstream,
         CASE WHEN d.distance_m > 0 THEN 'Infinity'::DOUBLE WHEN d.distance_m = 0 THEN 0.0 ELSE -d.distance_m END AS upstream,
         d.distance_m AS updown
  FROM d JOIN axes a ON a.seg = d.from_seg JOIN axes b ON b.subset = a.subset AND b.seg = d.to_seg),
slots AS (SELECT a.subset, a.pos AS row_pos, CAST(a.seg AS VARCHAR) AS label, c.col_pos
          FROM axes a JOIN sizes s ON s.subset = a.subset,
               LATERAL (SELECT CAST(unnest(range(s.n)) AS INTEGER) AS col_pos) c)
SELECT t.subset, t.row_pos, t.label,
       list(c.downstream ORDER BY t.col_pos) AS downstream,
       list(c.upstream ORDER BY t.col_pos) AS upstream,
       list(c.updown ORDER BY t.col_pos) AS updown
FROM slots t LEFT JOIN cells c ON c.subset = t.subset AND c.row_pos = t.row_pos AND c.col_pos = t.col_pos
GROUP BY t.subset, t.row_pos, t.label
