-- Reference answer for cross_sell_top_k: each product's 10 companions on the most tickets.
WITH b AS (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
           WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
s AS (SELECT x.item, y.item AS partner, count(*) AS support
      FROM b x JOIN b y ON x.ticket = y.ticket AND x.item <> y.item GROUP BY 1, 2)
SELECT item, partner, support, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY support DESC, partner) AS rank FROM s)
WHERE rank <= 10
