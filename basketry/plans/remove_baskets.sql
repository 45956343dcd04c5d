-- Reference answer for remove_baskets: product clicks of visitors who never clicked product 137.
WITH rows AS (SELECT * FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL)
SELECT * FROM rows r WHERE NOT EXISTS (SELECT 1 FROM rows t WHERE t.wcs_user_sk = r.wcs_user_sk AND t.wcs_item_sk = 137)
