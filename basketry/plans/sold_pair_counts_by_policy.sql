-- Reference answer for sold_pair_counts_by_policy: the four cap policies with L = 4.
WITH lines AS (
  SELECT ss_ticket_number AS basket, ss_line, ss_item_sk AS item
  FROM store_sales
  WHERE ss_store_sk IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
    AND ss_item_sk IN (SELECT i_item_sk FROM product_dim WHERE i_category_id IN (1, 2, 3, 4, 5))),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY basket) AS n,
         row_number() OVER (PARTITION BY basket ORDER BY ss_line, item::VARCHAR) AS rn
  FROM lines),
kept AS (
  SELECT 'wrap' AS policy, basket, item, rn FROM ranked WHERE rn > n - n % 5
  UNION ALL SELECT 'drop', basket, item, rn FROM ranked WHERE n <= 4
  UNION ALL SELECT 'generic', basket, item, rn FROM ranked WHERE n <= 5
  UNION ALL SELECT 'head', basket, item, rn FROM ranked WHERE rn <= 4),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY policy, basket ORDER BY item::VARCHAR, rn) AS pos FROM kept)
SELECT a.policy, a.item AS pid1, b.item AS pid2, count(*) AS cnt
FROM pos a JOIN pos b ON a.policy = b.policy AND a.basket IS NOT DISTINCT FROM b.basket AND a.pos < b.pos
GROUP BY 1, 2, 3
