WITH RECURSIVE links AS (
    SELECT order_no, min(parent_order_no) AS parent
    FROM mfg_sheet WHERE order_no IS NOT NULL GROUP BY ALL
), descent(order_no, top_order, rooted, steps) AS (
    SELECT order_no, order_no, parent IS NULL, 0
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT order_no FROM links)
    UNION ALL
    SELECT l.order_no, top_order, rooted, steps + 1
    FROM descent d JOIN links l ON l.parent = d.order_no
)
SELECT order_no,
       CASE WHEN rooted THEN 'rooted' WHEN NOT rooted THEN 'broken' ELSE 'loop' END AS chain_state,
       CASE WHEN rooted THEN top_order END AS root_order_no,
       CASE WHEN rooted THEN steps END AS remake_depth,
       CASE WHEN rooted THEN count(*) OVER (PARTITION BY top_order) END AS family_size
FROM links
LEFT JOIN descent USING (order_no)
