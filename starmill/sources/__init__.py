"""Declared sources, hand-kept lookups and table sinks."""

from starmill.sources.declared import (
    LOOKUPS,
    RAW_FEEDS,
    SOURCE_SCHEMAS,
    UndeclaredSource,
    seed_load,
    source_path,
    source_query,
    source_scan,
    source_schema,
)
from starmill.sources.sinks import (
    clustered_write,
    materialize_table,
    materialize_view,
    replace_partitions,
    stored_files,
    write_table,
)

__all__ = [
    "LOOKUPS",
    "RAW_FEEDS",
    "SOURCE_SCHEMAS",
    "UndeclaredSource",
    "clustered_write",
    "materialize_table",
    "materialize_view",
    "replace_partitions",
    "seed_load",
    "source_path",
    "source_query",
    "source_scan",
    "source_schema",
    "stored_files",
    "write_table",
]
