-- Reference answer for item_graph_components: components of the graph of pairs on at least 3 tickets.
WITH RECURSIVE b AS (
  SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
  WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
e AS (SELECT x.item AS a, y.item AS b FROM b x JOIN b y ON x.ticket = y.ticket AND x.item < y.item
      GROUP BY 1, 2 HAVING count(*) >= 3),
adj AS (SELECT a AS u, b AS v FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
  SELECT u, u FROM adj
  UNION
  SELECT r.node, adj.v FROM reach r JOIN adj ON adj.u = r.other)
SELECT node AS item, min(other) AS component FROM reach GROUP BY 1
