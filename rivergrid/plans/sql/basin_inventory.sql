-- Per basin: segments, channel length, sites and temperature rows, gauges and discharge rows.
WITH b AS (SELECT basin, count(*) AS n_segments, sum(seg_length_m) AS length_m FROM reaches GROUP BY 1),
t AS (SELECT r.basin, count(DISTINCT o.site_id) AS n_sites, count(*) AS n_temp_rows
      FROM temp_obs o JOIN reaches r USING (seg_id_nat) GROUP BY 1),
f AS (SELECT r.basin, count(DISTINCT o.site_id) AS n_gauges, count(*) AS n_flow_rows
      FROM flow_obs o JOIN reaches r USING (seg_id_nat) GROUP BY 1)
SELECT b.basin, n_segments, length_m, coalesce(n_sites, 0) AS n_sites, coalesce(n_temp_rows, 0) AS n_temp_rows,
       coalesce(n_gauges, 0) AS n_gauges, coalesce(n_flow_rows, 0) AS n_flow_rows
FROM b LEFT JOIN t USING (basin) LEFT JOIN f USING (basin)
