-- Reference answer for pair_lift_by_store: store lift and chain lift of pairs on 3+ store tickets.
WITH b AS (SELECT DISTINCT ss_store_sk AS store, ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
           WHERE ss_store_sk IS NOT NULL AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
n AS (SELECT store, count(DISTINCT ticket) AS n FROM b GROUP BY 1),
cn AS (SELECT count(*) AS n FROM (SELECT DISTINCT store, ticket FROM b)),
si AS (SELECT store, item, count(*) AS s FROM b GROUP BY 1, 2),
ci AS (SELECT item, count(*) AS s FROM b GROUP BY 1),
sp AS (SELECT x.store, x.item AS pid1, y.item AS pid2, count(*) AS support
       FROM b x JOIN b y ON x.store = y.store AND x.ticket = y.ticket AND x.item < y.item GROUP BY 1, 2, 3),
cp AS (SELECT pid1, pid2, sum(support) AS support FROM sp GROUP BY 1, 2)
SELECT sp.store, sp.pid1, sp.pid2, sp.support,
       sp.support * n.n / (sa.s * sb.s) AS lift,
       cp.support * cn.n / (ca.s * cb.s) AS chain_lift
FROM sp JOIN n USING (store)
JOIN si sa ON sa.store = sp.store AND sa.item = sp.pid1
JOIN si sb ON sb.store = sp.store AND sb.item = sp.pid2
JOIN cp ON cp.pid1 = sp.pid1 AND cp.pid2 = sp.pid2
JOIN ci ca ON ca.item = sp.pid1 JOIN ci cb ON cb.item = sp.pid2, cn
WHERE sp.support >= 3
