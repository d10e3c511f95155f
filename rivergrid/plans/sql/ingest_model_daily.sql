-- Model output typed with time named date and NaN as null; every row kept.
SELECT seg_id_nat, "time" AS date,
       CASE WHEN (CAST(seg_tave_air AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_air END AS seg_tave_air,
       CASE WHEN (CAST(seg_rain AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_rain END AS seg_rain,
       CASE WHEN (CAST(seg_outflow AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_outflow END AS seg_outflow,
       CASE WHEN (CAST(seg_tave_gw AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_gw END AS seg_tave_gw,
       CASE WHEN (CAST(seg_tave_upstream AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_upstream END AS seg_tave_upstream,
       CASE WHEN (CAST(seg_tave_water AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_tave_water END AS seg_tave_water,
       CASE WHEN (CAST(seg_width AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE seg_width END AS seg_width
FROM model_daily
