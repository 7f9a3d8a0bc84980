WITH anchors AS (
    SELECT as_of, coalesce(max(ship_day), as_of) AS anchor
    FROM (SELECT DISTINCT as_of FROM reporting_windows)
    LEFT JOIN shipment_lines ON ship_day BETWEEN as_of - 90 AND as_of
    GROUP BY as_of
)
SELECT * FROM reporting_windows
UNION ALL SELECT as_of, 'r14_current', anchor - 14, anchor FROM anchors
UNION ALL SELECT as_of, 'r14_prior', anchor - 28, anchor - 14 FROM anchors
