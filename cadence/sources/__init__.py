"""Sources and sinks: raw-file readers, writers and the catalog-backed table store."""

from cadence.sources.readers import (EVENT_JSON_PATHS, conform, read_event_csv_typed,
                                     relative_source, scan_csv_text, scan_json_infer,
                                     list_files, scan_recursive,
                                     scan_json_schema, scan_parquet, stage_dated,
                                     stage_json_auto, stage_json_paths)
from cadence.sources.store import DAILY_TABLES, STAR_NAMES, WAREHOUSE_TABLES, Store, TableSpec
from cadence.sources.writers import (write_clustered, write_csv_quoted, write_jdbc,
                                     write_parquet, write_partitioned)

__all__ = [
    "EVENT_JSON_PATHS", "conform", "read_event_csv_typed", "relative_source", "scan_csv_text",
    "scan_json_infer", "scan_json_schema", "scan_recursive", "list_files", "scan_parquet", "stage_dated", "stage_json_auto",
    "stage_json_paths", "DAILY_TABLES", "STAR_NAMES", "WAREHOUSE_TABLES", "Store", "TableSpec",
    "write_clustered", "write_csv_quoted", "write_jdbc", "write_parquet", "write_partitioned",
]
