-- Reference answer for cap_budget_impact: what each policy keeps for budgets 6, 28, 120, 500 (L = 4, 8, 16, 32).
WITH sizes AS (
  SELECT count(*) AS n FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY ss_ticket_number),
budgets(max_pairs, l) AS (VALUES (6, 4), (28, 8), (120, 16), (500, 32)),
policies(policy) AS (VALUES ('wrap'), ('drop'), ('generic'), ('head')),
kept AS (
  SELECT max_pairs, l, policy, n,
         CASE policy WHEN 'wrap' THEN CASE WHEN n > l THEN n % (l + 1) ELSE n END
                     WHEN 'drop' THEN CASE WHEN n <= l THEN n ELSE 0 END
                     WHEN 'generic' THEN CASE WHEN n <= l + 1 THEN n ELSE 0 END
                     ELSE least(n, l) END AS k
  FROM sizes, budgets, policies)
SELECT max_pairs::BIGINT AS max_pairs, l::BIGINT AS max_items, policy,
       sum(CASE WHEN n > l THEN 1 ELSE 0 END)::BIGINT AS oversized_baskets,
       sum(k)::BIGINT AS kept_rows, sum(k * (k - 1) // 2)::BIGINT AS emitted_pairs
FROM kept GROUP BY 1, 2, 3
