-- Reference answer for pair_revenue: lines of either product summed over the tickets that hold both.
WITH l AS (SELECT DISTINCT * FROM store_sales WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
b AS (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM l),
p AS (SELECT ticket, x.item AS pid1, y.item AS pid2 FROM b x JOIN b y USING (ticket) WHERE x.item < y.item)
SELECT pid1, pid2, count(DISTINCT ticket) AS tickets,
       sum(coalesce(ss_quantity::DECIMAL(10,0) * ss_sales_price, 0))::DECIMAL(28,2) AS revenue
FROM p JOIN l ON l.ss_ticket_number = p.ticket AND l.ss_item_sk IN (pid1, pid2)
GROUP BY 1, 2 HAVING count(DISTINCT ticket) >= 2
