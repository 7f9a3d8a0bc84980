SELECT least(floor(pounds / 50) * 50, 1000)::INT AS band_start, on_pallet AS is_pallet,
       count(*) AS shipments, sum(cost) / sum(pounds) AS cost_per_lb,
       median(cost / pounds) AS median_cost_per_lb
FROM shipment_lines
WHERE cost > 0 AND pounds > 0
GROUP BY 1, 2
