-- Per destination segment: distinct segments draining into it by a finite positive cell, and the longest distance.
SELECT to_seg AS seg_id_nat,
       count(DISTINCT from_seg) FILTER (WHERE distance_m > 0 AND distance_m < 'Infinity'::DOUBLE) AS n_upstream,
       max(distance_m) FILTER (WHERE distance_m > 0 AND distance_m < 'Infinity'::DOUBLE) AS max_upstream_m
FROM reach_distances GROUP BY to_seg
