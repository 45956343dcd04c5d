-- Reference answer for pair_support: tickets holding both products, at least 2.
WITH b AS (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
           WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL)
SELECT x.item AS pid1, y.item AS pid2, count(*) AS support
FROM b x JOIN b y ON x.ticket = y.ticket AND x.item < y.item GROUP BY 1, 2 HAVING count(*) >= 2
