-- Reference answer for sold_together_by_customers: distinct customers of tickets holding both products.
WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item, ss_customer_sk AS customer,
         count(*) OVER (PARTITION BY ss_ticket_number) AS n
  FROM store_sales
  WHERE ss_ticket_number IS NOT NULL
    AND ss_store_sk IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
    AND ss_item_sk IN (SELECT i_item_sk FROM product_dim WHERE i_category_id IN (1, 2, 3, 4, 5))),
kept AS (SELECT * FROM lines WHERE n <= 32),
items AS (SELECT DISTINCT ticket, item FROM kept),
buyers AS (SELECT DISTINCT ticket, customer FROM kept WHERE customer IS NOT NULL)
SELECT a.item AS pid1, b.item AS pid2, count(DISTINCT c.customer) AS cnt
FROM items a JOIN items b ON a.ticket = b.ticket AND a.item < b.item
JOIN buyers c ON c.ticket = a.ticket
GROUP BY 1, 2 HAVING count(DISTINCT c.customer) >= 2
