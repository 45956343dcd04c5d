-- Reference answer for write_basket_lines: one ticket<TAB>item line per kept sales line.
SELECT coalesce(ss_ticket_number::VARCHAR, '\N') || chr(9) || ss_item_sk::VARCHAR AS line
FROM store_sales
WHERE ss_store_sk IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
  AND ss_item_sk IN (SELECT i_item_sk FROM product_dim WHERE i_category_id IN (1, 2, 3, 4, 5))
