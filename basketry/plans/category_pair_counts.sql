-- Reference answer for category_pair_counts: tickets holding both categories.
WITH b AS (SELECT DISTINCT s.ss_ticket_number AS ticket, p.i_category_id AS cat
           FROM store_sales s JOIN product_dim p ON s.ss_item_sk = p.i_item_sk
           WHERE s.ss_ticket_number IS NOT NULL AND p.i_category_id IS NOT NULL)
SELECT x.cat AS c1, y.cat AS c2, count(*) AS tickets
FROM b x JOIN b y ON x.ticket = y.ticket AND x.cat < y.cat GROUP BY 1, 2
