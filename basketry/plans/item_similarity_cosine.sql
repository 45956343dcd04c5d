-- Reference answer for item_similarity_cosine: cosine over visitors with at most 40 products.
WITH v AS (SELECT DISTINCT wcs_user_sk AS basket, wcs_item_sk AS item FROM web_clickstreams
           WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL),
vk AS (SELECT * FROM v WHERE basket IN (SELECT basket FROM v GROUP BY 1 HAVING count(*) <= 40)),
n AS (SELECT item, count(*) AS n FROM vk GROUP BY 1),
c AS (SELECT x.item AS pid1, y.item AS pid2, count(*) AS common FROM vk x JOIN vk y ON x.basket = y.basket AND x.item < y.item
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT pid1, pid2, common, common / sqrt(na.n * nb.n) AS similarity
FROM c JOIN n na ON na.item = c.pid1 JOIN n nb ON nb.item = c.pid2
