"""entryflow: export nested research entries as analysis-ready datasets on Spark.

The package turns a change log of nested entries into exports: it reduces the
log to current entries, filters them by access scope and search criteria,
keeps or drops fields by dotted path, pages and caps the result
deterministically, and writes Parquet, CSV or JSON bundles with a manifest.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
