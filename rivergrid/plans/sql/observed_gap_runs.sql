-- Each site's runs of consecutive days without a row, between its first and last day.
WITH d AS (SELECT DISTINCT site_id, CAST(date AS DATE) AS day FROM temp_obs),
l AS (SELECT site_id, day, lag(day) OVER (PARTITION BY site_id ORDER BY day) AS prev FROM d)
SELECT site_id, CAST(prev + 1 AS TIMESTAMP) AS gap_start, CAST(day - 1 AS TIMESTAMP) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS n_days
FROM l WHERE day - prev > 1
