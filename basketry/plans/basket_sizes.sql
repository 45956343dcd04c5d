-- Reference answer for basket_sizes: lines per ticket, NULL tickets as one basket.
SELECT ss_ticket_number AS basket, count(*) AS n FROM store_sales GROUP BY 1
