-- Reference answer for top_viewed_together: distinct visitors per (target, partner), top 30 per target.
WITH rows AS (
  SELECT wcs_user_sk AS basket, wcs_item_sk AS item, count(*) OVER (PARTITION BY wcs_user_sk) AS n
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL),
seen AS (SELECT DISTINCT basket, item FROM rows WHERE n <= 32),
counts AS (
  SELECT a.item AS pid1, b.item AS pid2, count(*) AS cnt
  FROM seen a JOIN seen b ON a.basket = b.basket AND a.item <> b.item
  WHERE a.item IN (137) GROUP BY 1, 2)
SELECT pid1, pid2, cnt FROM counts
QUALIFY row_number() OVER (PARTITION BY pid1 ORDER BY cnt DESC, pid2) <= 30
