"""SQL statements of what the request jobs compute (DuckDB, tables as views)."""

from __future__ import annotations

# Dotted leaf paths of the entry index; arrays of structs add no path step.
ENTRY_LEAF_PATHS_SQL = """[
  'entry_id', 'upload_id', 'entry_type', 'entry_name', 'mainfile', 'parser_name',
  'main_author', 'viewers', 'writers', 'published', 'with_embargo',
  'upload_create_time', 'entry_create_time', 'last_processing_time', 'datasets',
  'results.material.elements', 'results.material.chemical_formula_reduced',
  'results.material.chemical_formula_hill', 'results.material.n_elements',
  'results.material.structural_type', 'results.material.symmetry.crystal_system',
  'results.material.symmetry.space_group_number', 'results.method.method_name',
  'results.method.program_name', 'results.method.program_version',
  'results.method.basis_set_type', 'results.properties.available_properties',
  'results.properties.n_calculations', 'results.properties.total_energy',
  'results.properties.electronic.band_gap.value', 'results.properties.electronic.band_gap.type',
  'data.m_def', 'data.name', 'data.lab_id', 'data.description', 'data.tags',
  'data.results_score', 'data.components.name', 'data.components.mass_fraction',
  'data.components.lot'
]"""


def _clean(expr: str) -> str:
    """White space, then single quotes, then double quotes stripped from both ends."""
    return (
        "regexp_replace(regexp_replace(regexp_replace("
        f"{expr}, '^\\s+|\\s+$', '', 'g'), '^''+|''+$', '', 'g'), '^\"+|\"+$', '', 'g')"
    )


VALIDATED_REQUESTS_CTE = f"""
staged AS (
  SELECT request_id, user_id, upload_id, submitted_at,
         coalesce(owner, 'visible') AS owner,
         coalesce(page_size, 1000)::BIGINT AS page_size,
         coalesce(output_file_type, 'parquet') AS output_file_type,
         coalesce(zip_output, true) AS zip_output,
         list_transform(coalesce(required_include, []), lambda s: {_clean('s')}) AS include,
         list_transform(coalesce(required_exclude, []), lambda s: {_clean('s')}) AS exclude,
         replace({_clean('query')}, '''', '"') AS q
  FROM export_requests
),
parsed AS (
  SELECT *, CASE WHEN q IS NOT NULL AND json_valid(q) AND json_type(q::JSON) = 'OBJECT'
                 THEN q::JSON END AS obj
  FROM staged
),
validated AS (
  SELECT *,
    CASE
      WHEN user_id IS NULL THEN 'missing_user'
      WHEN owner NOT IN ('public', 'visible', 'shared', 'user', 'staging') THEN 'bad_owner'
      WHEN page_size <= 0 THEN 'bad_page_size'
      WHEN output_file_type NOT IN ('parquet', 'csv', 'json') THEN 'bad_file_type'
      WHEN obj IS NULL THEN 'bad_query'
      WHEN len(list_filter(json_keys(obj), lambda k: NOT list_contains({ENTRY_LEAF_PATHS_SQL}, k))) > 0
        THEN 'unknown_path'
    END AS reason
  FROM parsed
)"""

VALIDATE_EXPORT_REQUESTS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT request_id, reason IS NULL AS valid, reason, owner, page_size,
       CAST(obj AS VARCHAR) AS criteria, include, exclude, output_file_type, zip_output,
       CASE WHEN output_file_type = 'csv' THEN 'parquet' ELSE output_file_type END AS batch_file_type
FROM validated"""

ACCESS_CTE = f"""
{VALIDATED_REQUESTS_CTE},
ups AS (SELECT DISTINCT ON (upload_id) upload_id, main_author, coauthors FROM uploads),
access AS (
  SELECT v.request_id, u.upload_id IS NOT NULL AS upload_found,
         coalesce(u.upload_id IS NOT NULL
                  AND (v.user_id = u.main_author OR list_contains(u.coauthors, v.user_id)), false) AS may_write
  FROM validated v LEFT JOIN ups u ON u.upload_id = v.upload_id
  WHERE v.reason IS NULL OR v.reason IN ('bad_query', 'unknown_path')
),
status AS (
  SELECT v.request_id,
    CASE
      WHEN v.reason IS NOT NULL AND v.reason NOT IN ('bad_query', 'unknown_path') THEN 'rejected'
      WHEN NOT coalesce(a.may_write, false) THEN 'denied'
      WHEN v.reason IS NOT NULL THEN 'failed'
      ELSE 'exported'
    END AS status
  FROM validated v LEFT JOIN access a USING (request_id)
)"""

CHECK_UPLOAD_ACCESS_SQL = f"""
WITH {ACCESS_CTE}
SELECT request_id, upload_found, may_write,
       CASE WHEN NOT upload_found THEN 'unknown_upload' WHEN NOT may_write THEN 'not_writer' END AS reason
FROM access"""

# Names an upload already holds: (upload_id, kind, base, counter).
EXISTING_NAMES_CTE = """
files AS (SELECT DISTINCT upload_id, path FROM upload_files),
existing AS (
  SELECT DISTINCT upload_id, 'zip' AS kind,
         regexp_extract(path, '^(.*?)(?:\\(([1-9][0-9]*)\\))?\\.zip$', 1) AS base,
         coalesce(try_cast(nullif(regexp_extract(path, '^(.*?)(?:\\(([1-9][0-9]*)\\))?\\.zip$', 2), '') AS INTEGER), 0) AS counter
  FROM files WHERE NOT contains(path, '/') AND suffix(path, '.zip')
  UNION
  SELECT DISTINCT upload_id, 'dir' AS kind,
         regexp_extract(split_part(path, '/', 1), '^(.*?)(?:\\(([1-9][0-9]*)\\))?$', 1) AS base,
         coalesce(try_cast(nullif(regexp_extract(split_part(path, '/', 1), '^(.*?)(?:\\(([1-9][0-9]*)\\))?$', 2), '') AS INTEGER), 0) AS counter
  FROM files
)"""


def _claimed(status: str, base_expr: str) -> str:
    return f"""
WITH {ACCESS_CTE}, {EXISTING_NAMES_CTE},
claims AS (
  SELECT v.request_id, v.upload_id, {base_expr} AS base,
         CASE WHEN v.zip_output THEN 'zip' ELSE 'dir' END AS kind,
         row_number() OVER (PARTITION BY v.upload_id, {base_expr}, v.zip_output
                            ORDER BY v.submitted_at, v.request_id) - 1 AS i
  FROM validated v JOIN status s USING (request_id) WHERE s.status = '{status}'
),
taken AS (
  SELECT e.upload_id, e.base, e.kind,
         e.counter - (row_number() OVER (PARTITION BY e.upload_id, e.base, e.kind ORDER BY e.counter) - 1) AS g
  FROM existing e JOIN (SELECT DISTINCT upload_id, base, kind FROM claims) w USING (upload_id, base, kind)
),
numbered AS (
  SELECT c.*, c.i + (SELECT count(*) FROM taken t
                     WHERE t.upload_id = c.upload_id AND t.base = c.base AND t.kind = c.kind AND t.g <= c.i) AS n
  FROM claims c
)
SELECT request_id,
       base || CASE WHEN n = 0 THEN '' ELSE '(' || n::VARCHAR || ')' END
            || CASE WHEN kind = 'zip' THEN '.zip' ELSE '' END AS bundle_name
FROM numbered"""


# export_entries_ and the submission time as ISO-8601 UTC, ':' as '-'.
BUNDLE_BASE_SQL = (
    "'export_entries_' || replace(strftime(v.submitted_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')"
    " || CASE WHEN strftime(v.submitted_at AT TIME ZONE 'UTC', '%f') = '000000' THEN ''"
    " ELSE '.' || strftime(v.submitted_at AT TIME ZONE 'UTC', '%f') END || '+00:00', ':', '-')"
)

BUNDLE_NAMES_SQL = _claimed("exported", BUNDLE_BASE_SQL)

ERROR_BUNDLE_NAMES_SQL = _claimed("failed", "'export_entries_error'")

PRIOR_EXPORT_BUNDLES_SQL = """
WITH files AS (SELECT DISTINCT upload_id, path, size_bytes FROM upload_files),
named AS (
  SELECT upload_id, path, size_bytes,
         NOT contains(path, '/') AND suffix(path, '.zip') AS zipped,
         CASE WHEN NOT contains(path, '/') AND suffix(path, '.zip') THEN path
              ELSE split_part(path, '/', 1) END AS bundle_name
  FROM files
),
bundles AS (
  SELECT upload_id, bundle_name, zipped, count(DISTINCT path) AS files, sum(size_bytes) AS total_bytes
  FROM named
  WHERE starts_with(bundle_name, 'export_entries_') AND (zipped OR NOT suffix(bundle_name, '.zip'))
  GROUP BY ALL
),
stamped AS (
  SELECT *, regexp_extract(bundle_name,
    '^export_entries_(\\d{4}-\\d{2}-\\d{2})T(\\d{2})-(\\d{2})-(\\d{2})(\\.\\d{1,6})?\\+00-00(\\([1-9][0-9]*\\))?(\\.zip)?$',
    ['d', 'h', 'm', 's', 'f']) AS p
  FROM bundles
)
SELECT upload_id, bundle_name, zipped, starts_with(bundle_name, 'export_entries_error') AS is_error,
       CASE WHEN p.d <> '' THEN try_cast(p.d || ' ' || p.h || ':' || p.m || ':' || p.s || p.f || '+00' AS TIMESTAMPTZ) END
         AS start_time,
       files::BIGINT AS files, total_bytes::BIGINT AS total_bytes
FROM stamped"""



def _like(pattern: str) -> str:
    """A field pattern as a LIKE pattern: '*' is any run of characters, all else literal."""
    return (
        f"replace(replace(replace(replace({pattern}, '\\', '\\\\'), '%', '\\%'), '_', '\\_'), '*', '%')"
    )


RESOLVE_FIELD_PATTERNS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE},
leaves AS (
  SELECT path, list_transform(range(1, len(string_split(path, '.')) + 1),
                              lambda i: array_to_string(string_split(path, '.')[1:i], '.')) AS anc
  FROM (SELECT unnest({ENTRY_LEAF_PATHS_SQL}) AS path)
)
SELECT v.request_id, l.path
FROM validated v, leaves l
WHERE v.reason IS NULL AND (
  l.path = 'entry_id' OR (
    (len(v.include) = 0
     OR len(list_filter(v.include, lambda p: len(list_filter(l.anc, lambda a: like_escape(a, {_like('p')}, '\\'))) > 0)) > 0)
    AND len(list_filter(v.exclude, lambda p: len(list_filter(l.anc, lambda a: like_escape(a, {_like('p')}, '\\'))) > 0)) = 0
  )
)"""

EXPORT_ERROR_BUNDLE_SQL = f"""
SELECT request_id, bundle_name, 0::BIGINT AS num_entries_exported, true AS error_present
FROM ({ERROR_BUNDLE_NAMES_SQL})"""

UPLOAD_EXPORT_USAGE_SQL = f"""
WITH prior AS ({PRIOR_EXPORT_BUNDLES_SQL}),
per_upload AS (
  SELECT upload_id, count(*) AS bundles, count(*) FILTER (WHERE zipped) AS zipped_bundles,
         count(*) FILTER (WHERE is_error) AS error_bundles, sum(total_bytes) AS bundle_bytes,
         min(start_time) AS first_export, max(start_time) AS last_export
  FROM prior GROUP BY upload_id
)
SELECT u.upload_id, coalesce(p.bundles, 0)::BIGINT AS bundles,
       coalesce(p.zipped_bundles, 0)::BIGINT AS zipped_bundles,
       coalesce(p.error_bundles, 0)::BIGINT AS error_bundles,
       p.bundle_bytes::BIGINT AS bundle_bytes, p.first_export, p.last_export
FROM (SELECT DISTINCT upload_id FROM uploads) u LEFT JOIN per_upload p ON p.upload_id = u.upload_id"""
