-- Reference answer for kv_lines_validate: status of every raw line after stripping control characters.
WITH stripped AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM kv_lines),
counted AS (
  SELECT *, length(s) - length(replace(s, chr(9), '')) AS tabs FROM stripped),
classified AS (
  SELECT *, CASE WHEN s = '' THEN 'empty' WHEN tabs = 0 THEN 'no_tab' WHEN tabs > 1 THEN 'extra_field' ELSE 'ok' END AS status
  FROM counted)
SELECT line_id, file_name, line_no,
       CASE WHEN status IN ('ok', 'extra_field') THEN substr(s, 1, strpos(s, chr(9)) - 1) END AS key,
       CASE WHEN status IN ('ok', 'extra_field') THEN substr(s, strpos(s, chr(9)) + 1) END AS value,
       status
FROM classified
