"""SQL statements of what the review jobs compute (DuckDB, tables as views)."""

from __future__ import annotations

from entryflow.plans.entry_sql import CURRENT_ENTRIES_CTE
from entryflow.plans.page_file_sql import PAGE_FILES_CTE

# Fields with one value, lists, and lists of structs with their fields.
SINGLE_FIELDS = (
    "entry_id", "upload_id", "entry_type", "entry_name", "mainfile", "parser_name", "main_author", "published", "with_embargo",
    "upload_create_time", "entry_create_time", "last_processing_time", "results.material.chemical_formula_reduced",
    "results.material.chemical_formula_hill", "results.material.n_elements", "results.material.structural_type",
    "results.material.symmetry.crystal_system", "results.material.symmetry.space_group_number", "results.method.method_name",
    "results.method.program_name", "results.method.program_version", "results.method.basis_set_type", "results.properties.n_calculations",
    "results.properties.total_energy", "data.m_def", "data.name", "data.lab_id", "data.description", "data.results_score",
)
LIST_FIELDS = ("viewers", "writers", "datasets", "results.material.elements", "results.properties.available_properties", "data.tags")
STRUCT_LIST_FIELDS = {"results.properties.electronic.band_gap": ("value", "type"), "data.components": ("name", "mass_fraction", "lot")}

_TESTS = {
    **{path: f"{path} IS NOT NULL" for path in SINGLE_FIELDS},
    **{path: f"len(list_filter({path}, lambda x: x IS NOT NULL)) > 0" for path in LIST_FIELDS},
    **{f"{path}.{name}": f"len(list_filter({path}, lambda x: x.{name} IS NOT NULL)) > 0" for path, names in STRUCT_LIST_FIELDS.items() for name in names},
}

FIELD_COVERAGE_SQL = f"WITH {CURRENT_ENTRIES_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT entry_type, '{path}' AS path, count(*) AS entries, count(*) FILTER ({test}) AS filled FROM current_entries GROUP BY entry_type"
    for path, test in _TESTS.items()
)

STALE_EXPORTS_SQL = f"""
WITH {PAGE_FILES_CTE},
held AS (
  SELECT export_id, written_at, unnest(json_extract(p, '$[*]')) AS e FROM classified WHERE kind <> 'bad'
),
exported AS (
  SELECT export_id, json_extract_string(e, '$.entry_id') AS entry_id, min(written_at) AS exported_at
  FROM held GROUP BY ALL HAVING entry_id IS NOT NULL
),
newest AS (SELECT entry_id, max(last_processing_time) AS changed_at FROM entry_index GROUP BY entry_id)
SELECT r.export_id, count(x.entry_id) AS entries, count(*) FILTER (changed_at > exported_at) AS reindexed,
       count(*) FILTER (x.entry_id IS NOT NULL AND changed_at IS NULL) AS "unknown",
       max(changed_at) FILTER (changed_at > exported_at) AS newest_change
FROM (SELECT DISTINCT export_id FROM page_batches) r
LEFT JOIN exported x ON x.export_id = r.export_id
LEFT JOIN newest n ON n.entry_id = x.entry_id
GROUP BY r.export_id"""
