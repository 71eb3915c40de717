"""Expected-result SQL (DuckDB dialect) for the landing-zone jobs, over landing_files."""

_RE = r"^landing/namespace=([^/]*)/table=([^/]*)/run_date=([^/]*)/batch_id=([^/]*)/(.+)$"

BATCH_FILES_SQL = f"""
SELECT regexp_extract(path, '{_RE}', 1) AS namespace, regexp_extract(path, '{_RE}', 2) AS table_name,
       regexp_extract(path, '{_RE}', 3) AS run_date, regexp_extract(path, '{_RE}', 4) AS batch_id,
       regexp_extract(path, '{_RE}', 5) AS rel, size, content
FROM landing_files WHERE regexp_matches(path, '{_RE}')
"""

BATCH_CATALOG_SQL = f"""
WITH f AS ({BATCH_FILES_SQL})
SELECT namespace, table_name, run_date, batch_id,
       NOT (batch_id LIKE '%.tmp' OR batch_id LIKE '%.bak') AS loadable,
       bool_or(rel = 'manifest.json') AS has_manifest,
       count(*) FILTER (WHERE rel LIKE 'parts/%') AS part_files,
       coalesce(sum(size) FILTER (WHERE rel LIKE 'parts/%'), 0) AS part_bytes
FROM f GROUP BY namespace, table_name, run_date, batch_id
"""

VALIDATE_BATCHES_SQL = f"""
WITH f AS ({BATCH_FILES_SQL}),
b AS (SELECT namespace, table_name, run_date, batch_id,
             bool_or(rel = 'manifest.json') AS hm, bool_or(rel LIKE 'parts/%') AS hp,
             bool_or(rel LIKE 'parts/%' AND (rel LIKE '%.csv' OR rel LIKE '%.csv.gz')) AS hc,
             max(CASE WHEN rel = 'manifest.json' THEN content END) AS mc
      FROM f GROUP BY ALL),
t AS (SELECT *, try(decode(mc)) AS m FROM b),
p AS (SELECT namespace, table_name, run_date, batch_id,
        CASE WHEN NOT hm THEN ['missing manifest']
             WHEN NOT hp THEN ['missing parts']
             WHEN m IS NULL OR NOT json_valid(m) THEN ['broken manifest']
             ELSE list_concat(
               list_transform(list_filter(['namespace', 'table', 'run_date', 'batch_id', 'files'],
                 lambda k: NOT list_contains(CASE WHEN json_type(m) = 'OBJECT' THEN json_keys(m)
                                             ELSE []::VARCHAR[] END, k)),
                 lambda k: 'missing key: ' || k),
               CASE WHEN hc THEN []::VARCHAR[] ELSE ['no csv'] END) END AS problems
      FROM t)
SELECT namespace, table_name, run_date, batch_id, unnest(problems) AS problem FROM p
"""

PROMOTE_BATCH_SQL = f"""
WITH f AS ({BATCH_FILES_SQL}),
b AS (SELECT namespace, table_name, run_date, batch_id,
             count(*) FILTER (WHERE rel LIKE 'parts/%') AS parts,
             count(*) FILTER (WHERE rel LIKE 'parts/%' AND (rel LIKE '%.csv' OR rel LIKE '%.csv.gz'))
               AS part_files
      FROM f WHERE NOT (batch_id LIKE '%.tmp' OR batch_id LIKE '%.bak') GROUP BY ALL)
SELECT namespace, table_name, run_date, batch_id, part_files FROM (
  SELECT *, row_number() OVER (PARTITION BY namespace, table_name
                               ORDER BY run_date DESC, batch_id DESC) AS rn
  FROM b WHERE parts > 0) WHERE rn = 1
"""

LANDING_RETENTION_SQL = f"""
WITH f AS ({BATCH_FILES_SQL}),
b AS (SELECT namespace, table_name, run_date, batch_id,
             bool_or(rel LIKE 'parts/%' AND rel LIKE '%.csv') AS has_csv
      FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY namespace, table_name
                 ORDER BY 'run_date=' || run_date || '/batch_id=' || batch_id DESC) <= 3 AS protected,
             CAST(try_strptime(run_date, '%Y%m%d') AS TIMESTAMP) AS day
      FROM b)
SELECT namespace, table_name, run_date, batch_id, protected,
       coalesce(day < TIMESTAMP '2025-11-15 06:00:00' - INTERVAL 60 DAY AND has_csv, false) AS compress,
       coalesce(NOT protected AND day < TIMESTAMP '2025-11-15 06:00:00' - INTERVAL 90 DAY, false)
         AS "delete"
FROM r
"""

FILE_RETENTION_SQL = """
SELECT path, 'archive' AS action, 'archive/' || substr(path, 5) AS destination
FROM landing_files
WHERE regexp_matches(path, '^csv/.+/[^/]+$') AND path LIKE '%.csv'
  AND modified_at < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 60 DAY
"""

# Line ends counted on the bytes as hex pairs: each LF, and each CR not followed by LF; a
# last line without a break counts too.
BUILD_MANIFEST_SQL = """
WITH f AS (SELECT path, content, regexp_extract_all(hex(content), '..') AS l
           FROM landing_files WHERE path LIKE 'drop/%' OR path LIKE 'csv/%')
SELECT path, octet_length(content) AS size, md5(content) AS md5,
       greatest(len(list_filter(l, lambda x: x = '0A'))
                + len(list_filter(range(1, len(l) + 1),
                                  lambda i: l[i] = '0D' AND (i = len(l) OR l[i + 1] <> '0A')))
                + CASE WHEN len(l) > 0 AND l[len(l)] NOT IN ('0A', '0D') THEN 1 ELSE 0 END
                - 1, 0) AS rows
FROM f
"""
