-- Reference answer for viewed_vs_sold_pairs: visitors viewing both beside tickets selling both.
WITH v AS (SELECT DISTINCT wcs_user_sk AS basket, wcs_item_sk AS item FROM web_clickstreams
           WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL),
vk AS (SELECT * FROM v WHERE basket IN (SELECT basket FROM v GROUP BY 1 HAVING count(*) <= 40)),
t AS (SELECT DISTINCT ss_ticket_number AS basket, ss_item_sk AS item FROM store_sales
      WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
vc AS (SELECT x.item AS pid1, y.item AS pid2, count(*) AS viewed FROM vk x JOIN vk y ON x.basket = y.basket AND x.item < y.item GROUP BY 1, 2),
sc AS (SELECT x.item AS pid1, y.item AS pid2, count(*) AS sold FROM t x JOIN t y ON x.basket = y.basket AND x.item < y.item GROUP BY 1, 2)
SELECT pid1, pid2, coalesce(viewed, 0) AS viewed, coalesce(sold, 0) AS sold
FROM vc FULL JOIN sc USING (pid1, pid2)
WHERE coalesce(viewed, 0) >= 2 OR coalesce(sold, 0) >= 2
