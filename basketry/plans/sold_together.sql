-- Reference answer for sold_together: capped ticket baskets, text-ordered pairs by self-join.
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
  SELECT basket, item, row_number() OVER (PARTITION BY basket ORDER BY item::VARCHAR, rn) AS pos
  FROM ranked WHERE rn > n - n % 33)
SELECT a.item AS pid1, b.item AS pid2, count(*) AS cnt
FROM kept a JOIN kept b ON a.basket IS NOT DISTINCT FROM b.basket AND a.pos < b.pos
GROUP BY 1, 2 HAVING count(*) > 2
