-- Reference answer for oversized_baskets_report: baskets over L = 32 and what each policy keeps.
WITH sizes AS (
  SELECT 'sales' AS source, ss_ticket_number AS basket, count(*) AS n
  FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'clicks', wcs_user_sk, count(*)
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL GROUP BY 2)
SELECT source, basket, n, n % 33 AS wrap_rows, CASE WHEN n = 33 THEN n ELSE 0 END AS generic_rows,
       32::BIGINT AS head_rows
FROM sizes WHERE n > 32
