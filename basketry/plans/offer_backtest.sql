-- Reference answer for offer_backtest: both methods' offers from sales before March 2026, checked against later ones.
WITH e AS (SELECT * FROM store_sales WHERE ss_sold_ts < TIMESTAMP '2026-03-01'),
b AS (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM e WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
s AS (SELECT x.item, y.item AS partner, count(*) AS support FROM b x JOIN b y ON x.ticket = y.ticket AND x.item <> y.item GROUP BY 1, 2),
companions AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY item ORDER BY support DESC, partner) <= 10),
later AS (SELECT DISTINCT ss_customer_sk AS customer, ss_item_sk AS item FROM store_sales
          WHERE ss_sold_ts >= TIMESTAMP '2026-03-01' AND ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL),
owned AS (SELECT DISTINCT ss_customer_sk AS customer, ss_item_sk AS item FROM e
          WHERE ss_item_sk IS NOT NULL AND ss_customer_sk IN (SELECT customer FROM later)),
votes AS (SELECT customer, partner AS item, count(*) AS votes, sum(support) AS support FROM owned JOIN companions USING (item) GROUP BY 1, 2),
sellers AS (SELECT item, count(*) AS tickets FROM b GROUP BY 1),
offers AS (
  (SELECT 'companions' AS method, customer, item FROM votes v
   WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customer = v.customer AND o.item = v.item)
   QUALIFY row_number() OVER (PARTITION BY customer ORDER BY votes DESC, support DESC, item) <= 10)
  UNION ALL
  (SELECT 'bestsellers', customer, item FROM (SELECT DISTINCT customer FROM owned) c CROSS JOIN sellers s
   WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customer = c.customer AND o.item = s.item)
   QUALIFY row_number() OVER (PARTITION BY customer ORDER BY tickets DESC, item) <= 10))
SELECT method, count(DISTINCT o.customer) AS customers, count(o.item) AS offers, count(l.item) AS hits,
       CASE WHEN count(o.item) > 0 THEN count(l.item) / count(o.item) END AS hit_rate
FROM (VALUES ('companions'), ('bestsellers')) m(method) LEFT JOIN offers o USING (method)
LEFT JOIN later l ON l.customer = o.customer AND l.item = o.item
GROUP BY 1
