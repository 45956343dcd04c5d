-- Reference answer for kv_key_runs: maximal runs of equal keys over parsed lines of each file.
WITH stripped AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM kv_lines),
parsed AS (
  SELECT file_name, line_no, substr(s, 1, strpos(s, chr(9)) - 1) AS key
  FROM stripped WHERE strpos(s, chr(9)) > 0),
marked AS (
  SELECT *, CASE WHEN key IS DISTINCT FROM lag(key) OVER (PARTITION BY file_name ORDER BY line_no) THEN 1 ELSE 0 END AS b
  FROM parsed),
runs AS (
  SELECT *, sum(b) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT file_name, min(key) AS key, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS n
FROM runs GROUP BY file_name, run
