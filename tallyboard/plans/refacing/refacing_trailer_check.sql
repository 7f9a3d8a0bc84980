SELECT export_id, count(*) FILTER (NOT trailer) AS detail_rows,
       count(*) FILTER (trailer) AS trailer_rows,
       coalesce(sum(clean_value) FILTER (NOT trailer), 0) AS detail_total,
       sum(coalesce(clean_value, 0)) FILTER (trailer) AS trailer_total,
       CASE WHEN trailer_total IS NULL THEN 'no_trailer'
            WHEN abs(detail_total - trailer_total) < 0.005 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM refacing_rows
GROUP BY export_id
