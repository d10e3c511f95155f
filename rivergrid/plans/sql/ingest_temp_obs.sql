-- Temperature observations typed, NaN as null in the three temperatures; every row kept.
SELECT seg_id_nat, subseg_id, site_id, date,
       CASE WHEN (CAST(mean_temp_c AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE mean_temp_c END AS mean_temp_c,
       CASE WHEN (CAST(min_temp_c AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE min_temp_c END AS min_temp_c,
       CASE WHEN (CAST(max_temp_c AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE max_temp_c END AS max_temp_c,
       in_time_holdout, in_space_holdout, test
FROM temp_obs
