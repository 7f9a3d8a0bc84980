SELECT job_id, coalesce(sum(quantity) FILTER (lower(kind) = 'door'), 0)::BIGINT AS doors,
       coalesce(sum(quantity) FILTER (lower(kind) = 'drawer'), 0)::BIGINT AS drawers
FROM (SELECT *, regexp_replace(product_kind, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS kind
      FROM job_line)
WHERE job_id IS NOT NULL
GROUP BY ALL
