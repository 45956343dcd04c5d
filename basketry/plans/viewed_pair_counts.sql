-- Reference answer for viewed_pair_counts: every text-ordered pair of the capped visitor baskets.
WITH rows AS (
  SELECT wcs_user_sk AS basket, wcs_item_sk AS item,
         count(*) OVER (PARTITION BY wcs_user_sk) AS n,
         row_number() OVER (PARTITION BY wcs_user_sk ORDER BY wcs_click_ts, wcs_click_sk, wcs_item_sk::VARCHAR) AS rn
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL),
kept AS (
  SELECT basket, item, row_number() OVER (PARTITION BY basket ORDER BY item::VARCHAR, rn) AS pos
  FROM rows WHERE rn > n - n % 33)
SELECT a.item AS pid1, b.item AS pid2, count(*) AS cnt
FROM kept a JOIN kept b ON a.basket = b.basket AND a.pos < b.pos
GROUP BY 1, 2
