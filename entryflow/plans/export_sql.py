"""SQL statements of what the export jobs return once their output is read back."""

from __future__ import annotations

from entryflow.plans.entry_sql import (
    CURRENT_ENTRIES_CTE,
    ENTRY_LEAVES_SQL,
    EXPORT_LEAVES_SQL,
    STANDARD_MATCHES_CTE,
    VISIBLE_TO_TARGET_SQL,
)
from entryflow.plans.targets import BUSIEST_UPLOAD_SQL

# The standard export's rows: first 100,000 matches by entry_id, exported leaves.
EXPORT_ROWS_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT {EXPORT_LEAVES_SQL} FROM ranked WHERE rank <= 100000"""

EXPORT_PAGES_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT ((rank - 1) // 1000 + 1)::BIGINT AS page, {EXPORT_LEAVES_SQL} FROM ranked WHERE rank <= 100000"""

EXPORT_PAGE_POSITIONS_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT ((rank - 1) // 1000 + 1)::BIGINT AS page, ((rank - 1) % 1000 + 1)::BIGINT AS position,
       {EXPORT_LEAVES_SQL}
FROM ranked WHERE rank <= 100000"""

# The same rows as CSV holds them: lists and structs as JSON text.
EXPORT_CSV_ROWS_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT entry_id,
  to_json(results.material.elements)::VARCHAR AS results_material_elements,
  results.material.chemical_formula_reduced AS results_material_chemical_formula_reduced,
  results.material.chemical_formula_hill AS results_material_chemical_formula_hill,
  results.material.n_elements AS results_material_n_elements,
  results.material.structural_type AS results_material_structural_type,
  results.material.symmetry.crystal_system AS results_material_symmetry_crystal_system,
  results.material.symmetry.space_group_number AS results_material_symmetry_space_group_number,
  results.method.program_name AS results_method_program_name,
  results.method.program_version AS results_method_program_version,
  results.method.basis_set_type AS results_method_basis_set_type,
  to_json(results.properties.available_properties)::VARCHAR AS results_properties_available_properties,
  results.properties.n_calculations AS results_properties_n_calculations,
  results.properties.total_energy AS results_properties_total_energy,
  to_json(results.properties.electronic.band_gap)::VARCHAR AS results_properties_electronic_band_gap,
  data.results_score AS data_results_score
FROM ranked WHERE rank <= 100000"""

# Everything visible to the target user, every leaf, no cap.
EXPORT_FULL_CORPUS_SQL = f"""
WITH {CURRENT_ENTRIES_CTE}, {BUSIEST_UPLOAD_SQL}
SELECT {ENTRY_LEAVES_SQL} FROM current_entries WHERE {VISIBLE_TO_TARGET_SQL}"""

# The live export after the whole index has streamed: every match, no cap.
STREAM_EXPORT_NEW_ENTRIES_SQL = f"""
WITH {STANDARD_MATCHES_CTE}
SELECT {EXPORT_LEAVES_SQL} FROM matches"""
