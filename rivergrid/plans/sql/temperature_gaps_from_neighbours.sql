-- Each segment's temperature per observed day, from itself or the nearest observed segment.
WITH observed AS (
  SELECT seg_id_nat, date, avg(mean_temp_c) AS temp_c
  FROM (SELECT DISTINCT * FROM temp_obs WHERE seg_id_nat IS NOT NULL AND mean_temp_c BETWEEN -50 AND 50)
  GROUP BY seg_id_nat, date
), cells AS (
  SELECT r.seg_id_nat, d.date FROM (SELECT DISTINCT seg_id_nat FROM reaches) r, (SELECT DISTINCT date FROM observed) d
), near AS (
  SELECT from_seg, to_seg, abs(distance_m) AS distance_m FROM reach_distances
  WHERE from_seg <> to_seg AND CAST(distance_m AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')
  UNION
  SELECT seg_id_nat, seg_id_nat, 0.0 FROM reaches
), ranked AS (
  SELECT c.seg_id_nat, c.date, o.temp_c, o.seg_id_nat AS source_seg, n.distance_m
  FROM cells c JOIN near n ON n.from_seg = c.seg_id_nat JOIN observed o ON o.seg_id_nat = n.to_seg AND o.date = c.date
  QUALIFY row_number() OVER (PARTITION BY c.seg_id_nat, c.date
                             ORDER BY (o.seg_id_nat <> c.seg_id_nat), n.distance_m, o.seg_id_nat) = 1
)
SELECT c.seg_id_nat, c.date, r.temp_c, r.source_seg, r.distance_m FROM cells c LEFT JOIN ranked r USING (seg_id_nat, date)
