-- Reference answer for basket_pairs_head_capped: each key's first 32 lines across files, all pairs.
WITH stripped AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM kv_lines),
parsed AS (
  SELECT line_id, file_name, line_no, substr(s, 1, strpos(s, chr(9)) - 1) AS basket, substr(s, strpos(s, chr(9)) + 1) AS value
  FROM stripped WHERE strpos(s, chr(9)) > 0),
kept AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY basket ORDER BY file_name, line_no) <= 32)
SELECT a.basket, least(a.value, b.value) AS pid1, greatest(a.value, b.value) AS pid2
FROM kept a JOIN kept b ON a.basket = b.basket AND a.line_id < b.line_id
