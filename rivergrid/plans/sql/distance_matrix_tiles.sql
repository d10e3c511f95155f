WITH kept AS (SELECT * FROM reach_distances WHERE from_seg <> 1003 AND to_seg <> 1003),
ids AS (SELECT from_seg AS seg FROM kept UNION SELECT to_seg FROM kept),
listed AS (SELECT m.subset, i.seg, min(m.pos) AS pos FROM subset_members m JOIN ids i ON i.seg = m.seg_id_nat GROUP BY ALL),
axes AS (
    SELECT 'full' AS subset, seg, row_number() OVER (ORDER BY seg) - 1 AS pos FROM ids
    UNION ALL
    SELECT subset, seg, row_number() OVER (PARTITION BY subset ORDER BY pos) - 1 FROM listed
),
blocks AS (SELECT subset, (pos // 50)::INT AS block, list(seg ORDER BY pos) AS segs FROM axes GROUP BY ALL),
present AS (
    SELECT DISTINCT f.subset, (f.pos // 50)::INT AS row_block, (t.pos // 50)::INT AS col_block
    FROM kept k JOIN axes f ON f.seg = k.from_seg JOIN axes t ON t.seg = k.to_seg AND t.subset = f.subset
),
cells AS (
    SELECT p.subset, p.row_block, p.col_block, f.pos AS row_pos, t.pos AS col_pos, k.distance_m AS d
    FROM present p
    JOIN axes f ON f.subset = p.subset AND f.pos // 50 = p.row_block
    JOIN axes t ON t.subset = p.subset AND t.pos // 50 = p.col_block
    LEFT JOIN kept k ON k.from_seg = f.seg AND k.to_seg = t.seg
),
tiles AS (
    SELECT subset, row_block, col_block,
        list(CASE WHEN d < 0 THEN 'inf'::DOUBLE WHEN d = 0 THEN 0 ELSE d END ORDER BY row_pos, col_pos) AS downstream,
        list(CASE WHEN d > 0 THEN 'inf'::DOUBLE WHEN d = 0 THEN 0 ELSE -d END ORDER BY row_pos, col_pos) AS upstream,
        list(d ORDER BY row_pos, col_pos) AS updown
    FROM cells GROUP BY ALL
)
SELECT t.subset, row_block, col_block, f.segs AS from_segs, c.segs AS to_segs, downstream, upstream, updown
FROM tiles t
JOIN blocks f ON f.subset = t.subset AND f.block = t.row_block
JOIN blocks c ON c.subset = t.subset AND c.block = t.col_block
