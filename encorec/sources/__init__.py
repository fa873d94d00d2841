"""Table schemas, readers and restart-safe writers."""

from encorec.sources.tables import ACCESS_FEATURES, SCHEMAS, read_table
from encorec.sources.sinks import latest_version, publish, read_published, replace_folder

__all__ = ["ACCESS_FEATURES", "SCHEMAS", "read_table", "publish", "latest_version", "read_published", "replace_folder"]
