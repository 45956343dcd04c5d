-- Reference answer for basket_pair_budget: visitor basket sizes against a budget of 500 pairs (L = 32).
SELECT wcs_user_sk AS basket, count(*) AS n, count(*) * (count(*) - 1) // 2 AS n_pairs,
       32::BIGINT AS max_items, count(*) <= 32 AS fits
FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL GROUP BY 1
