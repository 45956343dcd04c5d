-- Reference answer for reducer_parity_report: both reducers' pairs (32 lines a basket) compared per key.
WITH stripped AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM kv_lines),
parsed AS (
  SELECT line_id, file_name, line_no, substr(s, 1, strpos(s, chr(9)) - 1) AS key, substr(s, strpos(s, chr(9)) + 1) AS value
  FROM stripped WHERE strpos(s, chr(9)) > 0),
marked AS (
  SELECT *, CASE WHEN key IS DISTINCT FROM lag(key) OVER (PARTITION BY file_name ORDER BY line_no) THEN 1 ELSE 0 END AS b
  FROM parsed),
runs AS (
  SELECT *, sum(b) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run FROM marked),
sized AS (
  SELECT *, count(*) OVER (PARTITION BY file_name, run) AS n,
         row_number() OVER (PARTITION BY file_name, run ORDER BY line_no) AS pos
  FROM runs),
old AS (SELECT * FROM sized WHERE pos > n - n % 33),
new AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_name, line_no) <= 32),
pairs AS (
  SELECT a.key, least(a.value, b.value) AS pid1, greatest(a.value, b.value) AS pid2, 1 AS o, 0 AS r
  FROM old a JOIN old b ON a.file_name = b.file_name AND a.run = b.run AND a.line_id < b.line_id
  UNION ALL
  SELECT a.key, least(a.value, b.value), greatest(a.value, b.value), 0, 1
  FROM new a JOIN new b ON a.key = b.key AND a.line_id < b.line_id),
counted AS (SELECT key, pid1, pid2, sum(o) AS o, sum(r) AS r FROM pairs GROUP BY 1, 2, 3)
SELECT key, sum(o)::BIGINT AS original, sum(r)::BIGINT AS rewrite, sum(greatest(o - r, 0))::BIGINT AS lost, sum(greatest(r - o, 0))::BIGINT AS added
FROM counted GROUP BY 1
