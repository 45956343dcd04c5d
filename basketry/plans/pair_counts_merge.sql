-- Reference answer for pair_counts_merge: per-date ticket baskets, wrap cap with L = 32, summed over dates.
WITH lines AS (
  SELECT DATE '1970-01-01' + (epoch_us(ss_sold_ts) // 86400000000)::INTEGER AS d,
         ss_ticket_number AS basket, ss_line, ss_item_sk AS item
  FROM store_sales WHERE ss_item_sk IS NOT NULL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY d, basket) AS n,
         row_number() OVER (PARTITION BY d, basket ORDER BY ss_line, item::VARCHAR) AS rn
  FROM lines),
kept AS (
  SELECT d, basket, item, row_number() OVER (PARTITION BY d, basket ORDER BY item::VARCHAR, rn) AS pos
  FROM ranked WHERE rn > n - n % 33)
SELECT a.item AS pid1, b.item AS pid2, count(*) AS cnt
FROM kept a JOIN kept b ON a.d = b.d AND a.basket IS NOT DISTINCT FROM b.basket AND a.pos < b.pos
GROUP BY 1, 2
