-- Reference answer for sort_basket: each ticket's item keys as text in byte order, repeats kept.
SELECT ss_ticket_number AS basket, list(ss_item_sk::VARCHAR ORDER BY ss_item_sk::VARCHAR) AS items
FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY 1
