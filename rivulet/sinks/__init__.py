"""Archive writers and readers, and the console preview."""

from rivulet.sinks.archive import FORMAT_OPTIONS, read_archive, write_archive
from rivulet.sinks.console import preview

__all__ = ["FORMAT_OPTIONS", "preview", "read_archive", "write_archive"]
