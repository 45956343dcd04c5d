-- Reference answer for view_to_buy_pairs: a view strictly before a buy of another product in a session.
WITH d AS (
  SELECT * FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY wcs_click_sk ORDER BY wcs_received_ts, wcs_click_ts NULLS FIRST, wcs_user_sk NULLS FIRST, wcs_item_sk NULLS FIRST, wcs_web_page_sk NULLS FIRST, wcs_action NULLS FIRST, wcs_referrer NULLS FIRST) = 1),
g AS (
  SELECT *, CASE WHEN lag(wcs_click_ts) OVER w IS NULL
                   OR epoch_us(wcs_click_ts) - epoch_us(lag(wcs_click_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS b
  FROM d WINDOW w AS (PARTITION BY wcs_user_sk ORDER BY wcs_click_ts, wcs_click_sk)),
s AS (
  SELECT *, sum(b) OVER (PARTITION BY wcs_user_sk ORDER BY wcs_click_ts, wcs_click_sk ROWS UNBOUNDED PRECEDING) AS sid,
         lower(trim(wcs_action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS action
  FROM g)
, sizes AS (SELECT wcs_user_sk, sid FROM s WHERE wcs_item_sk IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT wcs_item_sk) <= 40),
rows AS (SELECT s.* FROM s JOIN sizes USING (wcs_user_sk, sid) WHERE wcs_item_sk IS NOT NULL),
v AS (SELECT wcs_user_sk, sid, wcs_item_sk AS viewed, min(wcs_click_ts) AS t FROM rows WHERE action = 'view' GROUP BY 1, 2, 3),
b AS (SELECT wcs_user_sk, sid, wcs_item_sk AS bought, max(wcs_click_ts) AS t FROM rows WHERE action = 'buy' GROUP BY 1, 2, 3)
SELECT viewed, bought, count(*) AS sessions
FROM v JOIN b USING (wcs_user_sk, sid) WHERE viewed <> bought AND v.t < b.t GROUP BY 1, 2
