-- Per segment and day: present rain values of the segment and all that drain into it, and their mean.
WITH RECURSIVE m AS (SELECT seg_id_nat, "time" AS date, max(CASE WHEN CAST(seg_rain AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE seg_rain END) AS rain
                     FROM model_daily GROUP BY 1, 2),
c AS (SELECT seg_id_nat AS node, seg_id_nat AS src FROM (SELECT seg_id_nat FROM reaches UNION SELECT seg_id_nat FROM m)
      UNION
      SELECT r.to_seg_id, c.src FROM c JOIN reaches r ON r.seg_id_nat = c.node WHERE r.to_seg_id IN (SELECT seg_id_nat FROM reaches))
SELECT m.seg_id_nat, m.date, count(u.rain) AS n_present, avg(u.rain) AS rain_mean
FROM m JOIN c ON c.node = m.seg_id_nat LEFT JOIN m u ON u.seg_id_nat = c.src AND u.date = m.date GROUP BY 1, 2
