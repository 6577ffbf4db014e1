"""Declared schemas of the repository tables.

Reading with a declared schema keeps types stable across files and avoids a
schema-inference pass over the data, which at scale means one less full scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nested entry record as the search index stores it.
ENTRY_INDEX_DDL = """
entry_id STRING,
upload_id STRING,
entry_type STRING,
entry_name STRING,
mainfile STRING,
parser_name STRING,
main_author STRING,
viewers ARRAY<STRING>,
writers ARRAY<STRING>,
published BOOLEAN,
with_embargo BOOLEAN,
upload_create_time TIMESTAMP,
entry_create_time TIMESTAMP,
last_processing_time TIMESTAMP,
datasets ARRAY<STRING>,
results STRUCT<
  material: STRUCT<
    elements: ARRAY<STRING>,
    chemical_formula_reduced: STRING,
    chemical_formula_hill: STRING,
    n_elements: INT,
    structural_type: STRING,
    symmetry: STRUCT<crystal_system: STRING, space_group_number: INT>>,
  method: STRUCT<
    method_name: STRING,
    program_name: STRING,
    program_version: STRING,
    basis_set_type: STRING>,
  properties: STRUCT<
    available_properties: ARRAY<STRING>,
    n_calculations: INT,
    total_energy: DOUBLE,
    electronic: STRUCT<band_gap: ARRAY<STRUCT<value: DOUBLE, type: STRING>>>>>,
data STRUCT<
  m_def: STRING,
  name: STRING,
  lab_id: STRING,
  description: STRING,
  tags: ARRAY<STRING>,
  results_score: DOUBLE,
  components: ARRAY<STRUCT<name: STRING, mass_fraction: DOUBLE, lot: STRING>>>
"""

UPLOADS_DDL = """
upload_id STRING, upload_name STRING, main_author STRING,
coauthors ARRAY<STRING>, reviewers ARRAY<STRING>,
upload_create_time TIMESTAMP, published BOOLEAN, publish_time TIMESTAMP,
embargo_length INT, license STRING, last_update TIMESTAMP
"""

ACCOUNTS_DDL = """
user_id STRING, username STRING, display_name STRING, affiliation STRING,
is_admin BOOLEAN, created TIMESTAMP
"""

EXPORT_REQUESTS_DDL = """
request_id BIGINT, workflow_id STRING, submitted_at TIMESTAMP, upload_id STRING,
user_id STRING, owner STRING, page_size BIGINT, query STRING,
required_include ARRAY<STRING>, required_exclude ARRAY<STRING>,
output_file_type STRING, zip_output BOOLEAN
"""

UPLOAD_FILES_DDL = """
upload_id STRING, path STRING, size_bytes BIGINT, added_at TIMESTAMP
"""

PAGE_BATCHES_DDL = """
batch_id BIGINT, export_id STRING, page_no INT, file_name STRING,
written_at TIMESTAMP, page_after_value STRING, next_page_after_value STRING,
payload STRING
"""

TABLE_DDL = {
    "entry_index": ENTRY_INDEX_DDL,
    "uploads": UPLOADS_DDL,
    "accounts": ACCOUNTS_DDL,
    "export_requests": EXPORT_REQUESTS_DDL,
    "upload_files": UPLOAD_FILES_DDL,
    "page_batches": PAGE_BATCHES_DDL,
}


def compact_ddl(ddl: str) -> str:
    """The DDL on one line, as `DataFrameReader.schema` accepts it."""
    return " ".join(ddl.split())


def table_schema(name: str) -> T.StructType:
    """The declared schema of a table as a StructType (needs an active session)."""
    return T.StructType.fromDDL(compact_ddl(TABLE_DDL[name]))

# The unique key of an entry and the column that orders its versions.
ENTRY_KEY = "entry_id"
VERSION_COLUMN = "last_processing_time"
