-- Reference answer for one_basket_rows: every click of visitor 42.
SELECT * FROM web_clickstreams WHERE wcs_user_sk = 42
