-- Reference answer for viewed_not_bought: view pairs minus every pair the visitor bought.
WITH rows AS (
  SELECT wcs_user_sk AS visitor, wcs_item_sk AS item, lower(trim(wcs_action, ' \t\n\r')) AS action
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL)
SELECT visitor, item FROM rows v
WHERE action = 'view' AND NOT EXISTS (SELECT 1 FROM rows b WHERE b.action = 'buy' AND b.visitor = v.visitor AND b.item = v.item)
