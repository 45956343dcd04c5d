-- Reference answer for current_item_versions: open version with the latest start, else the latest version.
SELECT * FROM product_dim
QUALIFY row_number() OVER (PARTITION BY i_item_id ORDER BY (i_rec_end_ts IS NULL) DESC, i_rec_start_ts DESC, i_item_sk DESC) = 1
