-- Reference answer for anchor_pairs: the smallest item of a ticket paired with every other line.
WITH rows AS (
  SELECT ss_ticket_number AS basket, ss_item_sk::VARCHAR AS t,
         row_number() OVER (PARTITION BY ss_ticket_number ORDER BY ss_item_sk::VARCHAR) AS pos,
         min(ss_item_sk::VARCHAR) OVER (PARTITION BY ss_ticket_number) AS first
  FROM store_sales WHERE ss_item_sk IS NOT NULL)
SELECT basket, first AS pid1, t AS pid2 FROM rows WHERE pos > 1
