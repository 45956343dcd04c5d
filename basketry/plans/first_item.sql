-- Reference answer for first_item: the text-smallest item of each ticket.
SELECT ss_ticket_number AS basket, min(ss_item_sk::VARCHAR) AS item
FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY 1
