-- Reference answer for collect_baskets: each visitor's products in click order, repeats kept.
SELECT wcs_user_sk AS basket, list(wcs_item_sk ORDER BY wcs_click_ts, wcs_click_sk, wcs_item_sk) AS items
FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL GROUP BY 1
