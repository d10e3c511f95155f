-- Per site: least segment, distinct segments, first and last day, days, rows and exact copies.
SELECT site_id, min(seg_id_nat) AS seg_id_nat, count(DISTINCT seg_id_nat) AS n_segments,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM temp_obs x WHERE x.site_id IS NOT DISTINCT FROM t.site_id)) AS n_copies
FROM temp_obs t GROUP BY site_id
