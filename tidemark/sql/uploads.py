"""SQL statements: uploaded files as records, per-table checks and request validation."""

UPLOAD_RECORDS = r"""
WITH l AS (SELECT uri, line_no, regexp_replace(line, '\r$', '') AS text,
                  MAX(line_no) OVER (PARTITION BY uri) AS last_line FROM upload_lines),
r AS (SELECT uri, line_no, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
      FROM l WHERE line_no > 1 AND NOT (line_no = last_line AND text = ''))
SELECT uri, line_no,
       list_transform(raw, lambda x: CASE
           WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
             THEN replace(x[2:length(x) - 1], '""', '"')
           WHEN x = '' THEN NULL ELSE x END) AS fields,
       CAST(len(raw) AS INTEGER) AS n_fields
FROM r
"""

_TARGETS = """
SELECT * FROM (VALUES
  ('analytics.predictions',
   ['ticker', 'type', 'name', 'mae', 'predict', 'close_last', 'predict_date', 'predict_pct'],
   ['string', 'string', 'string', 'double', 'double', 'double', 'date', 'double']),
  ('analytics.prices',
   ['date', 'dividends', 'splits', 'open', 'high', 'low', 'close', 'adj_close', 'volume', 'real', 'ticker'],
   ['date', 'double', 'double', 'double', 'double', 'double', 'double', 'double', 'bigint', 'double', 'string'])
) t(table_id, columns, types)
"""

_FITS = r"""(fields[i] IS NULL OR types[i] = 'string'
   OR (types[i] = 'double' AND regexp_full_match(fields[i], '([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)'))
   OR (types[i] = 'bigint' AND regexp_full_match(fields[i], '[+-]?[0-9]+') AND TRY_CAST(fields[i] AS BIGINT) IS NOT NULL)
   OR (types[i] = 'date' AND regexp_full_match(fields[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND TRY_STRPTIME(fields[i], '%Y-%m-%d') IS NOT NULL))"""

CHECKED_RECORDS = f"""
WITH c AS (SELECT r.*, t.table_id, t.columns, t.types, len(t.types) AS n_cols
           FROM ({UPLOAD_RECORDS}) r CROSS JOIN ({_TARGETS}) t),
f AS (SELECT *, CASE WHEN n_fields <> n_cols THEN 0
                     ELSE COALESCE(list_position(list_transform(range(1, n_cols + 1), lambda i: {_FITS}), false), 0)
                END AS first_bad
      FROM c)
SELECT uri, table_id, line_no,
       CASE WHEN n_fields <> n_cols THEN 'field_count' WHEN first_bad > 0 THEN 'bad_value' END AS reason,
       CASE WHEN n_fields = n_cols AND first_bad > 0 THEN columns[first_bad] END AS "column",
       CASE WHEN n_fields = n_cols AND first_bad > 0 THEN fields[first_bad] END AS value
FROM f
"""

UPLOAD_QUARANTINE = f"SELECT * FROM ({CHECKED_RECORDS}) WHERE reason IS NOT NULL"

UPLOAD_FILE_CHECK = f"""
WITH files AS (SELECT DISTINCT uri FROM upload_lines),
k AS (SELECT uri, table_id, COUNT(*) AS records, SUM(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS bad,
             MIN(CASE WHEN reason IS NOT NULL THEN line_no END) AS first_bad_line
      FROM ({CHECKED_RECORDS}) GROUP BY uri, table_id)
SELECT f.uri, t.table_id, COALESCE(k.records, 0) AS records, COALESCE(k.bad, 0) AS bad_records,
       CAST(k.first_bad_line AS INTEGER) AS first_bad_line, COALESCE(k.bad, 0) = 0 AS loadable
FROM files f CROSS JOIN (SELECT table_id FROM ({_TARGETS})) t
LEFT JOIN k ON k.uri = f.uri AND k.table_id = t.table_id
"""

LOAD_REQUEST_VALIDATION = f"""
WITH r AS (SELECT request_id, CAST(COUNT(*) AS INTEGER) AS deliveries, ANY_VALUE(table_id) AS table_id,
                  ANY_VALUE(uri) AS uri, ANY_VALUE(replace_flag) AS replace_flag
           FROM load_requests GROUP BY request_id),
v AS (SELECT r.*,
        CASE WHEN table_id IS NULL THEN 'missing_table'
             WHEN table_id NOT IN ('analytics.predictions', 'analytics.prices') THEN 'unknown_table'
             WHEN uri IS NULL THEN 'missing_uri'
             WHEN replace_flag IS NULL THEN 'missing_flag'
             WHEN uri NOT IN (SELECT uri FROM upload_lines) THEN 'no_such_file'
             WHEN NOT (SELECT loadable FROM ({UPLOAD_FILE_CHECK}) c WHERE c.uri = r.uri AND c.table_id = r.table_id)
               THEN 'not_loadable'
        END AS reason
      FROM r)
SELECT request_id, deliveries, reason IS NULL AS valid, reason,
       CASE WHEN replace_flag IS NULL THEN NULL WHEN replace_flag = 1 THEN 'replace' ELSE 'append' END AS mode
FROM v
"""

LOAD_TABLE = f"""
WITH r AS (SELECT request_id, MIN(requested_at) AS requested_at, ANY_VALUE(table_id) AS table_id,
                  ANY_VALUE(uri) AS uri, ANY_VALUE(replace_flag) AS replace_flag
           FROM load_requests GROUP BY request_id),
v AS (SELECT r.*, c.loadable, c.records,
        CASE WHEN r.table_id IS NULL OR r.table_id NOT IN ('analytics.predictions', 'analytics.prices')
                  OR r.uri IS NULL OR r.replace_flag IS NULL
                  OR r.uri NOT IN (SELECT uri FROM upload_lines) THEN 'rejected'
             WHEN NOT c.loadable THEN 'failed' ELSE 'loaded' END AS outcome
      FROM r LEFT JOIN ({UPLOAD_FILE_CHECK}) c ON c.uri = r.uri AND c.table_id = r.table_id),
s AS (SELECT *, CASE WHEN outcome = 'loaded' THEN records ELSE 0 END AS rows_loaded,
             SUM(CASE WHEN outcome = 'loaded' AND replace_flag = 1 THEN 1 ELSE 0 END)
               OVER (PARTITION BY table_id ORDER BY requested_at, request_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
      FROM v)
SELECT request_id, table_id, outcome, rows_loaded,
       CASE WHEN table_id IN ('analytics.predictions', 'analytics.prices') THEN
         SUM(rows_loaded) OVER (PARTITION BY table_id, seg ORDER BY requested_at, request_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS rows_after
FROM s
"""
