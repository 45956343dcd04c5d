-- Reference answer for cart_reminders: cart products without a purchase at or after the latest cart time.
WITH c AS (
  SELECT wcs_user_sk AS customer, wcs_item_sk AS item, wcs_click_ts AS ts,
         lower(trim(wcs_action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS action
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL),
carted AS (SELECT customer, item, max(ts) AS carted_ts FROM c WHERE action = 'cart' GROUP BY 1, 2),
bought AS (
  SELECT customer, item, ts FROM c WHERE action = 'buy'
  UNION ALL
  SELECT ss_customer_sk, ss_item_sk, ss_sold_ts FROM store_sales WHERE ss_quantity IS NULL OR ss_quantity > 0),
mail AS (
  SELECT c_customer_sk AS customer, lower(trim(c_email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS email FROM shoppers)
SELECT email, item, max(carted_ts) AS carted_ts
FROM carted k JOIN mail USING (customer)
WHERE email <> '' AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer = k.customer AND b.item = k.item AND b.ts >= k.carted_ts)
GROUP BY 1, 2
