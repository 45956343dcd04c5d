-- Reference answer for basket_size_histogram: baskets per size and their uncapped pairs.
WITH sizes AS (
  SELECT 'sales' AS source, ss_ticket_number AS basket, count(*) AS n
  FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'clicks', wcs_user_sk, count(*)
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL GROUP BY 2)
SELECT source, n, count(*) AS baskets, count(*) * (n * (n - 1) // 2) AS pairs FROM sizes GROUP BY 1, 2
