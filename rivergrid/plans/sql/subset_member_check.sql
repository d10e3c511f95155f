-- List entries that are fractional, unknown, the excluded outlet, or repeated within their list.
WITH m AS (SELECT subset, pos, seg_id_nat,
                  row_number() OVER (PARTITION BY subset, seg_id_nat ORDER BY pos) AS k,
                  seg_id_nat IN (SELECT CAST(seg_id_nat AS DOUBLE) FROM reaches) AS known
           FROM subset_members)
SELECT subset, pos, seg_id_nat,
       CASE WHEN seg_id_nat <> floor(seg_id_nat) THEN 'fraction' WHEN NOT known THEN 'unknown'
            WHEN seg_id_nat = 1003 THEN 'excluded' WHEN k > 1 THEN 'repeated' END AS problem
FROM m WHERE seg_id_nat <> floor(seg_id_nat) OR NOT known OR seg_id_nat = 1003 OR k > 1
