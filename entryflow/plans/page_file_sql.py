"""SQL statements of what the page-file jobs compute (DuckDB, tables as views).

DuckDB's JSON reader rejects bare ``NaN``; the statements quote such values
where they stand as a field value (after ``:``), which is where page files
hold them, before parsing.
"""

from __future__ import annotations

# Distinct page files, their payload with bare non-finite values quoted, and its kind.
PAGE_FILES_CTE = """
files AS (SELECT DISTINCT ON (batch_id) * FROM page_batches),
quoted AS (
  SELECT *, regexp_replace(payload, '(:\\s*)(-?Infinity|NaN)(\\s*[,}\\]])', '\\1"\\2"\\3', 'g') AS p
  FROM files
),
classified AS (
  SELECT * EXCLUDE (p), p,
    CASE WHEN json_valid(p) AND json_type(p::JSON) = 'ARRAY' THEN
      CASE WHEN len(list_filter(json_extract(p, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0
           THEN 'objects' ELSE 'array' END
    ELSE 'bad' END AS kind
  FROM quoted
)"""

# One row per element of every readable (array of objects) file, 1-based position.
ELEMENTS_CTE = """
elements AS (
  SELECT batch_id, export_id, page_no, written_at,
         unnest(json_extract(p, '$[*]')) AS e,
         unnest(range(1, json_array_length(p::JSON)::BIGINT + 1)) AS position
  FROM classified WHERE kind = 'objects'
)"""

# n_elements as text: strings unchanged, numbers as written.
ELEMENT_COLUMNS_SQL = """
  json_extract_string(e, '$.entry_id') AS entry_id,
  json_extract_string(e, '$.entry_type') AS entry_type,
  json_extract_string(e, '$.results.material.chemical_formula_reduced') AS chemical_formula_reduced,
  CASE WHEN json_type(e, '$.results.material.n_elements') = 'VARCHAR'
       THEN json_extract_string(e, '$.results.material.n_elements')
       ELSE CAST(json_extract(e, '$.results.material.n_elements') AS VARCHAR) END AS n_elements,
  TRY_CAST(json_extract_string(e, '$.results.properties.total_energy') AS DOUBLE) AS total_energy,
  json_extract_string(e, '$.data.name') AS data_name,
  CAST(json_extract(e, '$.data.tags') AS VARCHAR[]) AS tags,
  json_extract_string(e, '$.upload_create_time') AS upload_create_time"""

QUARANTINE_BAD_BATCHES_SQL = f"""
WITH {PAGE_FILES_CTE}
SELECT batch_id, export_id, page_no FROM classified WHERE kind <> 'objects'"""

SCAN_JSON_ARRAYS_SQL = f"""
WITH {PAGE_FILES_CTE}, {ELEMENTS_CTE}
SELECT batch_id, position::INTEGER AS position, {ELEMENT_COLUMNS_SQL}
FROM elements"""

RESUME_STOPPED_EXPORT_SQL = f"""
WITH {PAGE_FILES_CTE},
pages AS (
  SELECT export_id, page_no, max(CASE WHEN kind <> 'bad' THEN 1 ELSE 0 END) AS any_ok
  FROM classified GROUP BY ALL
),
runs AS (
  SELECT export_id, count(*)::INTEGER AS pages_written, max(page_no)::INTEGER AS last_page_no,
         count(*) FILTER (WHERE any_ok = 0)::INTEGER AS bad_pages
  FROM pages GROUP BY ALL
),
last_rows AS (
  SELECT c.* FROM classified c JOIN runs r ON r.export_id = c.export_id AND c.page_no = r.last_page_no
),
last_first AS (
  SELECT export_id, next_page_after_value FROM last_rows
  QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY written_at, batch_id) = 1
),
done AS (SELECT export_id, bool_and(next_page_after_value IS NULL) AS complete FROM last_rows GROUP BY ALL),
ids AS (
  SELECT export_id, count(DISTINCT id) AS n FROM (
    SELECT export_id, unnest(list_transform(json_extract(p, '$[*]'), lambda x: json_extract_string(x, '$.entry_id'))) AS id
    FROM classified WHERE kind <> 'bad'
  ) WHERE id IS NOT NULL GROUP BY ALL
)
SELECT r.export_id, r.pages_written, r.last_page_no, d.complete,
       CASE WHEN d.complete THEN NULL ELSE l.next_page_after_value END AS resume_after,
       coalesce(i.n, 0)::BIGINT AS entries_written, r.bad_pages
FROM runs r JOIN done d USING (export_id) JOIN last_first l USING (export_id) LEFT JOIN ids i USING (export_id)"""

PAGE_BATCH_AUDIT_SQL = f"""
WITH {PAGE_FILES_CTE},
pages AS (
  SELECT export_id, page_no, count(DISTINCT batch_id) AS copies,
         max(CASE WHEN kind <> 'bad' THEN 1 ELSE 0 END) AS any_ok
  FROM classified GROUP BY ALL
),
first_any AS (
  SELECT * FROM classified
  QUALIFY row_number() OVER (PARTITION BY export_id, page_no ORDER BY written_at, batch_id) = 1
),
cursor_breaks AS (
  SELECT a.export_id, count(*) AS n
  FROM first_any a JOIN first_any b ON a.export_id = b.export_id AND a.page_no = b.page_no + 1
  WHERE a.page_no > 1 AND a.page_after_value IS DISTINCT FROM b.next_page_after_value
  GROUP BY ALL
),
first_ok AS (
  SELECT * FROM classified WHERE kind <> 'bad'
  QUALIFY row_number() OVER (PARTITION BY export_id, page_no ORDER BY written_at, batch_id) = 1
),
ids AS (
  SELECT export_id, page_no,
         unnest(list_transform(json_extract(p, '$[*]'), lambda x: json_extract_string(x, '$.entry_id'))) AS id,
         unnest(range(1, json_array_length(p::JSON)::BIGINT + 1)) AS pos
  FROM first_ok
),
order_breaks AS (
  SELECT export_id, count(*) FILTER (WHERE coalesce(id <= prev, false)) AS n
  FROM (SELECT *, lag(id) OVER (PARTITION BY export_id ORDER BY page_no, pos) AS prev FROM ids)
  GROUP BY ALL
),
runs AS (
  SELECT export_id, count(*)::INTEGER AS pages, max(page_no)::INTEGER AS highest_page,
         count(*) FILTER (WHERE page_no >= 1) AS in_range,
         count(*) FILTER (WHERE copies > 1)::INTEGER AS retried_pages,
         count(*) FILTER (WHERE any_ok = 0)::INTEGER AS bad_pages
  FROM pages GROUP BY ALL
),
files_per_run AS (SELECT export_id, count(DISTINCT batch_id) AS files FROM classified GROUP BY ALL)
SELECT r.export_id, f.files::BIGINT AS files, r.pages, r.highest_page,
       greatest(r.highest_page - r.in_range, 0)::INTEGER AS missing_pages,
       r.retried_pages, r.bad_pages,
       coalesce(c.n, 0)::INTEGER AS cursor_breaks, coalesce(o.n, 0)::BIGINT AS order_breaks
FROM runs r JOIN files_per_run f USING (export_id)
LEFT JOIN cursor_breaks c USING (export_id) LEFT JOIN order_breaks o USING (export_id)"""

MERGE_PAGE_BATCHES_SQL = f"""
WITH {PAGE_FILES_CTE},
chosen AS (
  SELECT * FROM classified
  QUALIFY row_number() OVER (PARTITION BY export_id, page_no ORDER BY written_at, batch_id) = 1
),
last_rows AS (
  SELECT c.* FROM classified c
  WHERE c.page_no = (SELECT max(page_no) FROM classified x WHERE x.export_id = c.export_id)
),
runs AS (
  SELECT export_id FROM last_rows GROUP BY ALL HAVING bool_and(next_page_after_value IS NULL)
  EXCEPT
  SELECT export_id FROM (
    SELECT export_id, page_no, max(CASE WHEN kind <> 'bad' THEN 1 ELSE 0 END) AS ok FROM classified GROUP BY ALL
  ) WHERE ok = 0
  EXCEPT
  SELECT export_id FROM chosen WHERE kind = 'bad'
),
ids AS (
  SELECT export_id, page_no,
         unnest(list_transform(json_extract(p, '$[*]'), lambda x: json_extract_string(x, '$.entry_id'))) AS entry_id,
         unnest(range(1, json_array_length(p::JSON)::BIGINT + 1)) AS pos
  FROM chosen WHERE export_id IN (SELECT export_id FROM runs)
)
SELECT export_id, row_number() OVER (PARTITION BY export_id ORDER BY page_no, pos)::BIGINT AS position, entry_id
FROM ids"""

# Elements of the first-written readable copy of every (run, page).
STREAM_MERGE_PAGE_FILES_SQL = f"""
WITH {PAGE_FILES_CTE},
chosen AS (
  SELECT * FROM classified WHERE kind <> 'bad'
  QUALIFY row_number() OVER (PARTITION BY export_id, page_no ORDER BY written_at, batch_id) = 1
)
SELECT export_id, page_no::INTEGER AS page_no,
       unnest(range(1, json_array_length(p::JSON)::BIGINT + 1))::INTEGER AS position,
       unnest(list_transform(json_extract(p, '$[*]'), lambda x: json_extract_string(x, '$.entry_id'))) AS entry_id
FROM chosen"""
