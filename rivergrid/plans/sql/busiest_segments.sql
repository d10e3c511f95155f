-- The twenty segments with the most temperature rows, ranked, with their share of rows with a segment.
WITH c AS (SELECT seg_id_nat, count(*) AS n_rows FROM temp_obs WHERE seg_id_nat IS NOT NULL GROUP BY 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, seg_id_nat) AS INTEGER) AS rank, seg_id_nat, n_rows,
                  n_rows / (SELECT sum(n_rows) FROM c) AS share FROM c)
SELECT * FROM ranked WHERE rank <= 20
