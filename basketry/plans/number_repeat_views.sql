-- Reference answer for number_repeat_views: repeat number of each click per visitor and product.
SELECT wcs_click_sk, wcs_user_sk, wcs_item_sk, wcs_click_ts,
       row_number() OVER (PARTITION BY wcs_user_sk, wcs_item_sk ORDER BY wcs_click_ts, wcs_click_sk) AS occurrence
FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL
