-- Reference answer for store_sales_validate: the first failing rule of every sales line.
WITH s AS (
  SELECT s.*, s.ss_item_sk IN (SELECT i_item_sk FROM product_dim) AS known FROM store_sales s),
e AS (
  SELECT *, CASE WHEN ss_ticket_number IS NULL THEN 'no_ticket' WHEN ss_item_sk IS NULL THEN 'no_item'
                 WHEN NOT known THEN 'unknown_item' WHEN ss_quantity IS NULL OR ss_quantity <= 0 THEN 'bad_quantity' END AS early
  FROM s)
SELECT ss_ticket_number, ss_line, ss_item_sk, ss_customer_sk, ss_store_sk, ss_sold_ts, ss_quantity, ss_sales_price,
       coalesce(early, CASE WHEN row_number() OVER (
         PARTITION BY ss_ticket_number, ss_line, ss_item_sk, ss_customer_sk, ss_store_sk, ss_sold_ts, ss_quantity, ss_sales_price, early
         ORDER BY ss_line) = 1 THEN 'ok' ELSE 'duplicate' END) AS status
FROM e
