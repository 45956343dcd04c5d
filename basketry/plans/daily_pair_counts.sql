-- Reference answer for daily_pair_counts: per UTC sale date, tickets of that date holding both products.
WITH b AS (SELECT DISTINCT DATE '1970-01-01' + (epoch_us(ss_sold_ts) // 86400000000)::INTEGER AS sale_date,
                  ss_ticket_number AS ticket, ss_item_sk AS item
           FROM store_sales WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL)
SELECT x.sale_date, x.item AS pid1, y.item AS pid2, count(*) AS support
FROM b x JOIN b y ON x.sale_date = y.sale_date AND x.ticket = y.ticket AND x.item < y.item
GROUP BY 1, 2, 3 HAVING count(*) >= 2
