-- Reference answer for max_basket_key: largest ticket number, never below zero.
SELECT greatest(coalesce(max(ss_ticket_number), 0), 0)::BIGINT AS max_key FROM store_sales
