-- Reference answer for customer_offers: companions of owned products, owned ones excluded before the top 10.
WITH b AS (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
           WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
s AS (SELECT x.item, y.item AS partner, count(*) AS support
      FROM b x JOIN b y ON x.ticket = y.ticket AND x.item <> y.item GROUP BY 1, 2),
companions AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY item ORDER BY support DESC, partner) <= 10),
owned AS (SELECT DISTINCT ss_customer_sk AS customer, ss_item_sk AS item FROM store_sales
          WHERE ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL),
votes AS (SELECT customer, partner AS item, count(*) AS votes, sum(support)::BIGINT AS support
          FROM owned JOIN companions USING (item) GROUP BY 1, 2)
SELECT customer, item, votes, support,
       (row_number() OVER (PARTITION BY customer ORDER BY votes DESC, support DESC, item))::INTEGER AS rank
FROM votes WHERE (customer, item) NOT IN (SELECT (customer, item) FROM owned)
QUALIFY rank <= 10
