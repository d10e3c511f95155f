WITH both_tables AS (
    SELECT 'temp_obs' AS source, seg_id_nat, date, site_id, mean_temp_c AS value FROM temp_obs
    UNION ALL
    SELECT 'flow_obs', seg_id_nat, date, site_id, discharge_cms FROM flow_obs
),
counted AS (
    SELECT *, count(*) FILTER (source = 'temp_obs') OVER k AS t, count(*) FILTER (source = 'flow_obs') OVER k AS f
    FROM both_tables WHERE seg_id_nat IS DISTINCT FROM 1003 WINDOW k AS (PARTITION BY seg_id_nat, date)
)
SELECT source, seg_id_nat, date, site_id, CASE WHEN value::VARCHAR = 'nan' THEN NULL ELSE value END AS value,
    CASE WHEN seg_id_nat IS NULL THEN 'null_key' ELSE 'repeated_key' END AS reason,
    greatest(1, CASE source WHEN 'temp_obs' THEN f ELSE t END)::BIGINT AS n_merged_rows
FROM counted WHERE seg_id_nat IS NULL OR greatest(t, f) > 1
