SELECT date_trunc('month', install_date)::DATE AS month_start, count(*) AS total_rows,
       count(*) FILTER (quality = 'blank') AS blank_rows,
       count(*) FILTER (quality = 'non_integer') AS non_integer_rows,
       count(*) FILTER (quality = 'negative') AS negative_rows,
       count(*) FILTER (quality = 'usable') AS usable_rows
FROM lead_time_rows
GROUP BY ALL
