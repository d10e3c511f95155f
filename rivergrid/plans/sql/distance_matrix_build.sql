-- Directional views of the matrix for full (ascending axis) and each list (list order, first position kept).
WITH d AS (SELECT * FROM reach_distances WHERE from_seg <> 1003 AND to_seg <> 1003),
ids AS (SELECT from_seg AS seg FROM d UNION SELECT to_seg FROM d),
full_axis AS (SELECT 'full' AS subset, seg, CAST(row_number() OVER (ORDER BY seg) - 1 AS INTEGER) AS pos FROM ids),
listed AS (SELECT subset, CAST(seg_id_nat AS BIGINT) AS seg, min(pos) AS first_pos FROM subset_members
           WHERE seg_id_nat = floor(seg_id_nat) GROUP BY 1, 2),
sub_axis AS (SELECT subset, seg, CAST(row_number() OVER (PARTITION BY subset ORDER BY first_pos) - 1 AS INTEGER) AS pos
             FROM listed WHERE seg IN (SELECT seg FROM ids)),
axes AS (SELECT * FROM full_axis UNION ALL SELECT * FROM sub_axis)
SELECT a.subset, a.pos AS row_pos, b.pos AS col_pos, d.from_seg, d.to_seg,
       CASE WHEN d.distance_m < 0 THEN 'Infinity'::DOUBLE WHEN d.distance_m = 0 THEN 0.0 ELSE d.distance_m END AS downstream,
       CASE WHEN d.distance_m > 0 THEN 'Infinity'::DOUBLE WHEN d.distance_m = 0 THEN 0.0 ELSE -d.distance_m END AS upstream,
       d.distance_m AS updown
FROM d JOIN axes a ON a.seg = d.from_seg JOIN axes b ON b.subset = a.subset AND b.seg = d.to_seg
