-- Reference answer for trending_pairs: growth of weekly ticket support into the week of 2026-03-02.
WITH d AS (SELECT (epoch_us(ss_sold_ts) // 86400000000)::INTEGER AS day, ss_ticket_number AS ticket, ss_item_sk AS item
           FROM store_sales WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
b AS (SELECT DISTINCT DATE '1970-01-01' + (day - ((day + 3) % 7)) AS week, ticket, item FROM d),
s AS (SELECT x.week, x.item AS pid1, y.item AS pid2, count(*) AS support
      FROM b x JOIN b y ON x.week = y.week AND x.ticket = y.ticket AND x.item < y.item GROUP BY 1, 2, 3),
now AS (SELECT * FROM s WHERE week = DATE '2026-03-02'),
prev AS (SELECT * FROM s WHERE week = DATE '2026-02-23')
SELECT now.pid1, now.pid2, now.support, now.support - coalesce(prev.support, 0) AS growth
FROM now LEFT JOIN prev USING (pid1, pid2)
WHERE now.support - coalesce(prev.support, 0) > 0
ORDER BY growth DESC, pid1, pid2 LIMIT 20
