-- Reference answer for load_clickstreams: clicks with a known normalised action and their UTC date.
WITH n AS (
  SELECT * REPLACE (lower(trim(wcs_action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS wcs_action),
         DATE '1970-01-01' + (epoch_us(wcs_click_ts) // 86400000000)::INTEGER AS click_date
  FROM web_clickstreams)
SELECT * FROM n WHERE wcs_action IN ('view', 'cart', 'buy')
