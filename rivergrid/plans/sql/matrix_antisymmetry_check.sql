-- Unordered pairs whose cells are not each other's negative, lack a mirror or are null; non-zero diagonals.
WITH ab AS (SELECT from_seg AS a, to_seg AS b, distance_m AS d FROM reach_distances WHERE from_seg < to_seg),
ba AS (SELECT to_seg AS a, from_seg AS b, distance_m AS d FROM reach_distances WHERE from_seg > to_seg),
j AS (SELECT coalesce(ab.a, ba.a) AS seg_a, coalesce(ab.b, ba.b) AS seg_b, ab.d AS d_ab, ba.d AS d_ba,
             ab.a IS NOT NULL AS has_ab, ba.a IS NOT NULL AS has_ba
      FROM ab FULL OUTER JOIN ba ON ab.a = ba.a AND ab.b = ba.b),
p AS (SELECT seg_a, seg_b, d_ab, d_ba,
        CASE WHEN NOT has_ab OR NOT has_ba THEN 'missing_mirror'
             WHEN d_ab IS NULL OR d_ba IS NULL THEN 'null'
             WHEN isfinite(d_ab) AND isfinite(d_ba) AND abs(d_ab + d_ba) > 1e-6 * greatest(abs(d_ab), abs(d_ba)) THEN 'mismatch'
             WHEN isfinite(d_ab) <> isfinite(d_ba) THEN 'mismatch'
             WHEN NOT isfinite(d_ab) AND NOT isfinite(d_ba) AND sign(d_ab) <> sign(d_ba) THEN 'mismatch' END AS problem
      FROM j
      UNION ALL
      SELECT from_seg, to_seg, distance_m, distance_m, CASE WHEN distance_m IS NULL OR distance_m <> 0 THEN 'diagonal' END
      FROM reach_distances WHERE from_seg = to_seg)
SELECT * FROM p WHERE problem IS NOT NULL
