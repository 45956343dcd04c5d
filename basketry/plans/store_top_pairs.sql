-- Reference answer for store_top_pairs: the 5 pairs on the most tickets of each store.
WITH b AS (SELECT DISTINCT ss_store_sk AS store, ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
           WHERE ss_store_sk IS NOT NULL AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
s AS (SELECT x.store, x.item AS pid1, y.item AS pid2, count(*) AS support
      FROM b x JOIN b y ON x.store = y.store AND x.ticket = y.ticket AND x.item < y.item GROUP BY 1, 2, 3)
SELECT store, pid1, pid2, support, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY support DESC, pid1, pid2) AS rank FROM s)
WHERE rank <= 5
