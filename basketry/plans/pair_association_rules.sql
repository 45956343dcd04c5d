-- Reference answer for pair_association_rules: one-to-one rules with support >= 2 and confidence >= 0.1.
WITH b AS (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
           WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
n AS (SELECT count(DISTINCT ticket) AS n FROM b),
single AS (SELECT item, count(*) AS s FROM b GROUP BY 1),
pair AS (SELECT x.item AS a, y.item AS c, count(*) AS s
         FROM b x JOIN b y ON x.ticket = y.ticket AND x.item <> y.item GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.a AS antecedent, p.c AS consequent, p.s AS support, p.s / sa.s AS confidence,
       (p.s / sa.s) / (sc.s / n.n) AS lift
FROM pair p JOIN single sa ON sa.item = p.a JOIN single sc ON sc.item = p.c, n
WHERE p.s / sa.s >= 0.1
