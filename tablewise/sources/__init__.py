"""Sources and sinks: Parquet tables, CSV files and folders, message topics, report tables."""

from tablewise.sources.files import (
    ENTRY_SCHEMA,
    MORTALITY_COLUMNS,
    MOVIE_SCHEMA,
    VEHICLE_SCHEMA,
    csv_scan,
    csv_scan_inferred,
    csv_scan_typed,
    csv_stream,
    read_table,
    table_path,
    table_stream,
    write_csv,
)
from tablewise.sources.sinks import cached, console_sink, preview, rows_to_table, schema_report
from tablewise.sources.topic import KafkaTopic, LogTopic, Topic, table_topic

__all__ = [
    "ENTRY_SCHEMA", "MORTALITY_COLUMNS", "MOVIE_SCHEMA", "VEHICLE_SCHEMA", "KafkaTopic", "LogTopic", "Topic",
    "cached", "console_sink", "csv_scan", "csv_scan_inferred", "csv_scan_typed", "csv_stream",
    "preview", "read_table", "rows_to_table", "schema_report", "table_path", "table_stream", "table_topic",
    "write_csv",
]
