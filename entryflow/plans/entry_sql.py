"""SQL statements of what the entry jobs compute, for checking them in tests.

They are written for DuckDB over the repository tables registered as views
under their own names, and state each result without Spark: a reader can
compare a job's output with its statement here.
"""

from __future__ import annotations

from entryflow.plans.targets import BUSIEST_UPLOAD_SQL, LATER_SNAPSHOT_TIME, SNAPSHOT_TIME

# The latest indexed row of every entry.
CURRENT_ENTRIES_CTE = """
current_entries AS (
  SELECT * FROM entry_index
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY last_processing_time DESC) = 1
)"""

# Every leaf of an entry, dots as underscores; lists of structs give one list per field.
ENTRY_LEAVES_SQL = """
  entry_id, upload_id, entry_type, entry_name, mainfile, parser_name, main_author,
  viewers, writers, published, with_embargo,
  upload_create_time, entry_create_time, last_processing_time, datasets,
  results.material.elements AS results_material_elements,
  results.material.chemical_formula_reduced AS results_material_chemical_formula_reduced,
  results.material.chemical_formula_hill AS results_material_chemical_formula_hill,
  results.material.n_elements AS results_material_n_elements,
  results.material.structural_type AS results_material_structural_type,
  results.material.symmetry.crystal_system AS results_material_symmetry_crystal_system,
  results.material.symmetry.space_group_number AS results_material_symmetry_space_group_number,
  results.method.method_name AS results_method_method_name,
  results.method.program_name AS results_method_program_name,
  results.method.program_version AS results_method_program_version,
  results.method.basis_set_type AS results_method_basis_set_type,
  results.properties.available_properties AS results_properties_available_properties,
  results.properties.n_calculations AS results_properties_n_calculations,
  results.properties.total_energy AS results_properties_total_energy,
  list_transform(results.properties.electronic.band_gap, lambda x: x.value) AS results_properties_electronic_band_gap_value,
  list_transform(results.properties.electronic.band_gap, lambda x: x.type) AS results_properties_electronic_band_gap_type,
  data.m_def AS data_m_def, data.name AS data_name, data.lab_id AS data_lab_id,
  data.description AS data_description, data.tags AS data_tags,
  data.results_score AS data_results_score,
  list_transform(data.components, lambda x: x.name) AS data_components_name,
  list_transform(data.components, lambda x: x.mass_fraction) AS data_components_mass_fraction,
  list_transform(data.components, lambda x: x.lot) AS data_components_lot"""

# The leaves the standard export keeps: results without method_name, and data.results_score.
EXPORT_LEAVES_SQL = """
  entry_id,
  results.material.elements AS results_material_elements,
  results.material.chemical_formula_reduced AS results_material_chemical_formula_reduced,
  results.material.chemical_formula_hill AS results_material_chemical_formula_hill,
  results.material.n_elements AS results_material_n_elements,
  results.material.structural_type AS results_material_structural_type,
  results.material.symmetry.crystal_system AS results_material_symmetry_crystal_system,
  results.material.symmetry.space_group_number AS results_material_symmetry_space_group_number,
  results.method.program_name AS results_method_program_name,
  results.method.program_version AS results_method_program_version,
  results.method.basis_set_type AS results_method_basis_set_type,
  results.properties.available_properties AS results_properties_available_properties,
  results.properties.n_calculations AS results_properties_n_calculations,
  results.properties.total_energy AS results_properties_total_energy,
  list_transform(results.properties.electronic.band_gap, lambda x: x.value) AS results_properties_electronic_band_gap_value,
  list_transform(results.properties.electronic.band_gap, lambda x: x.type) AS results_properties_electronic_band_gap_type,
  data.results_score AS data_results_score"""

# Visible to the target user: public, own, or listed as viewer; a null never grants access.
VISIBLE_TO_TARGET_SQL = """(
  coalesce(published AND NOT with_embargo, false)
  OR coalesce(main_author = (SELECT user_id FROM target), false)
  OR coalesce(list_contains(viewers, (SELECT user_id FROM target)), false)
)"""

# Current entries visible to the target user whose entry_type is exactly ELNSample.
STANDARD_MATCHES_CTE = f"""
{CURRENT_ENTRIES_CTE},
{BUSIEST_UPLOAD_SQL},
matches AS (
  SELECT * FROM current_entries
  WHERE {VISIBLE_TO_TARGET_SQL} AND coalesce(entry_type = 'ELNSample', false)
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY entry_id) AS rank FROM matches
)"""

SCAN_ENTRIES_SQL = f"SELECT {ENTRY_LEAVES_SQL} FROM entry_index"

CURRENT_ENTRIES_SQL = f"WITH {CURRENT_ENTRIES_CTE} SELECT {ENTRY_LEAVES_SQL} FROM current_entries"

ENTRIES_AS_OF_SQL = f"""
WITH as_of AS (
  SELECT * FROM entry_index
  WHERE last_processing_time <= TIMESTAMPTZ '{SNAPSHOT_TIME}+00'
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY last_processing_time DESC) = 1
)
SELECT {ENTRY_LEAVES_SQL} FROM as_of"""

FLATTEN_ENTRIES_SQL = CURRENT_ENTRIES_SQL

FILTER_OWNER_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}, {BUSIEST_UPLOAD_SQL}
SELECT entry_id FROM current_entries WHERE {VISIBLE_TO_TARGET_SQL}"""

OWNER_SCOPE_COUNTS_SQL = f"""
WITH {CURRENT_ENTRIES_CTE},
flags AS (
  SELECT entry_id, main_author,
         list_distinct(list_concat([main_author], coalesce(viewers, []))) AS users,
         coalesce(published AND NOT with_embargo, false) AS is_public,
         coalesce(NOT published, false) AS unpublished
  FROM current_entries
),
per_user AS (
  SELECT u AS user_id,
         count(*) FILTER (WHERE main_author = u) AS user_n,
         count(*) AS shared_n,
         count(*) FILTER (WHERE NOT is_public) AS shared_not_public,
         count(*) FILTER (WHERE unpublished) AS staging_n
  FROM (SELECT unnest(users) AS u, main_author, is_public, unpublished FROM flags)
  WHERE u IS NOT NULL
  GROUP BY u
),
pub AS (SELECT count(*) FILTER (WHERE is_public) AS n FROM flags)
SELECT a.user_id,
       (SELECT n FROM pub)::BIGINT AS public,
       coalesce(p.user_n, 0)::BIGINT AS "user",
       coalesce(p.shared_n, 0)::BIGINT AS shared,
       ((SELECT n FROM pub) + coalesce(p.shared_not_public, 0))::BIGINT AS visible,
       coalesce(p.staging_n, 0)::BIGINT AS staging
FROM (SELECT DISTINCT user_id FROM accounts) a LEFT JOIN per_user p ON p.user_id = a.user_id"""

FILTER_QUERY_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT entry_id FROM current_entries
WHERE coalesce(list_contains(results.material.elements, 'O'), false)
  AND coalesce(published = true, false)"""

PROJECT_INCLUDE_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT entry_id,
  results.material.elements AS results_material_elements,
  results.material.chemical_formula_reduced AS results_material_chemical_formula_reduced,
  results.material.chemical_formula_hill AS results_material_chemical_formula_hill,
  results.material.n_elements AS results_material_n_elements,
  results.material.structural_type AS results_material_structural_type,
  results.material.symmetry.crystal_system AS results_material_symmetry_crystal_system,
  results.material.symmetry.space_group_number AS results_material_symmetry_space_group_number,
  results.method.method_name AS results_method_method_name,
  results.method.program_name AS results_method_program_name,
  results.method.program_version AS results_method_program_version,
  results.method.basis_set_type AS results_method_basis_set_type,
  results.properties.available_properties AS results_properties_available_properties,
  results.properties.n_calculations AS results_properties_n_calculations,
  results.properties.total_energy AS results_properties_total_energy,
  list_transform(results.properties.electronic.band_gap, lambda x: x.value) AS results_properties_electronic_band_gap_value,
  list_transform(results.properties.electronic.band_gap, lambda x: x.type) AS results_properties_electronic_band_gap_type,
  data.results_score AS data_results_score
FROM current_entries"""

PROJECT_EXCLUDE_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT * EXCLUDE (results_method_method_name) FROM (SELECT {ENTRY_LEAVES_SQL} FROM current_entries)"""

STRINGIFY_NESTED_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}
SELECT entry_id, upload_id, entry_type, entry_name, mainfile, parser_name, main_author,
  to_json(viewers)::VARCHAR AS viewers, to_json(writers)::VARCHAR AS writers,
  published, with_embargo, upload_create_time, entry_create_time, last_processing_time,
  to_json(datasets)::VARCHAR AS datasets,
  to_json(results.material.elements)::VARCHAR AS results_material_elements,
  results.material.chemical_formula_reduced AS results_material_chemical_formula_reduced,
  results.material.chemical_formula_hill AS results_material_chemical_formula_hill,
  results.material.n_elements AS results_material_n_elements,
  results.material.structural_type AS results_material_structural_type,
  results.material.symmetry.crystal_system AS results_material_symmetry_crystal_system,
  results.material.symmetry.space_group_number AS results_material_symmetry_space_group_number,
  results.method.method_name AS results_method_method_name,
  results.method.program_name AS results_method_program_name,
  results.method.program_version AS results_method_program_version,
  results.method.basis_set_type AS results_method_basis_set_type,
  to_json(results.properties.available_properties)::VARCHAR AS results_properties_available_properties,
  results.properties.n_calculations AS results_properties_n_calculations,
  results.properties.total_energy AS results_properties_total_energy,
  to_json(results.properties.electronic.band_gap)::VARCHAR AS results_properties_electronic_band_gap,
  data.m_def AS data_m_def, data.name AS data_name, data.lab_id AS data_lab_id,
  data.description AS data_description,
  to_json(data.tags)::VARCHAR AS data_tags,
  data.results_score AS data_results_score,
  to_json(data.components)::VARCHAR AS data_components
FROM current_entries"""

COUNT_AVAILABLE_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT count(*)::BIGINT AS num_entries_available FROM matches"""

LIMIT_EXPORT_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT entry_id, rank::BIGINT AS rank FROM ranked WHERE rank <= 100000"""

ASSIGN_PAGES_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT entry_id, rank::BIGINT AS rank, ((rank - 1) // 1000 + 1)::BIGINT AS page
FROM ranked WHERE rank <= 100000"""

PAGE_AFTER_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT entry_id, row_number() OVER (ORDER BY entry_id)::INTEGER AS rank
FROM (SELECT entry_id FROM matches WHERE entry_id > 'V' ORDER BY entry_id LIMIT 1000)"""

PAGE_STATS_SQL = f"""
WITH {STANDARD_MATCHES_CTE},
paged AS (SELECT entry_id, rank, (rank - 1) // 1000 + 1 AS page FROM ranked WHERE rank <= 100000)
SELECT page::BIGINT AS page, count(*)::BIGINT AS num_entries_exported,
       (SELECT count(*) FROM matches)::BIGINT AS num_entries_available,
       CASE WHEN max(rank) < (SELECT count(*) FROM matches) THEN max(entry_id) END AS next_page_after_value
FROM paged GROUP BY page"""

EXPORT_SUMMARY_SQL = f"""
WITH {STANDARD_MATCHES_CTE}, c AS (SELECT count(*) AS n FROM matches)
SELECT least(n, 100000)::BIGINT AS num_entries_exported, n::BIGINT AS num_entries_available,
       n > 100000 AS reached_max_entries_limit
FROM c"""

PAGE_CURSOR_WALK_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT ((rank - 1) // 1000 + 1)::BIGINT AS page, min(entry_id) AS first_entry_id,
       max(entry_id) AS last_entry_id, count(*)::BIGINT AS num_entries
FROM ranked WHERE rank <= 100000 GROUP BY 1"""

EXPORT_ROWS_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT {EXPORT_LEAVES_SQL} FROM ranked WHERE rank <= 100000"""

# Latest row per entry at two times, judged by the standard request's selection.
EXPORT_CHANGES_SINCE_SQL = f"""
WITH {BUSIEST_UPLOAD_SQL},
flagged AS (
  SELECT entry_id, last_processing_time,
         {VISIBLE_TO_TARGET_SQL} AND coalesce(entry_type = 'ELNSample', false) AS m
  FROM entry_index
),
s1 AS (
  SELECT entry_id, m AS m1, last_processing_time AS v1 FROM flagged
  WHERE last_processing_time <= TIMESTAMPTZ '{SNAPSHOT_TIME}+00'
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY last_processing_time DESC) = 1
),
s2 AS (
  SELECT entry_id, m AS m2, last_processing_time AS v2 FROM flagged
  WHERE last_processing_time <= TIMESTAMPTZ '{LATER_SNAPSHOT_TIME}+00'
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY last_processing_time DESC) = 1
),
both_times AS (
  SELECT coalesce(s2.entry_id, s1.entry_id) AS entry_id, coalesce(m1, false) AS m1, v1,
         coalesce(m2, false) AS m2, v2
  FROM s1 FULL OUTER JOIN s2 ON s1.entry_id = s2.entry_id
)
SELECT entry_id,
       CASE WHEN m2 AND NOT m1 THEN 'entered' WHEN m2 AND m1 AND v2 > v1 THEN 'changed'
            WHEN m1 AND NOT m2 THEN 'left' END AS change,
       v2 AS last_processing_time
FROM both_times
WHERE (m2 AND NOT m1) OR (m2 AND m1 AND v2 > v1) OR (m1 AND NOT m2)"""
