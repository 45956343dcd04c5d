-- Reference answer for customer_basket_pairs: customers who bought both products, at least 3.
WITH b AS (SELECT DISTINCT ss_customer_sk AS customer, ss_item_sk AS item FROM store_sales
           WHERE ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL)
SELECT x.item AS pid1, y.item AS pid2, count(*) AS customers
FROM b x JOIN b y ON x.customer = y.customer AND x.item < y.item GROUP BY 1, 2 HAVING count(*) >= 3
