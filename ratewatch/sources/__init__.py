"""Reading the inputs with declared schemas and publishing results."""

from ratewatch.sources.feeds import Inputs, load_inputs, read_feed, read_crosswalk, read_hierarchy
from ratewatch.sources.store import (
    commit_version,
    export_table,
    new_version,
    publish_table,
    append_table,
    read_published,
    output_root,
    shared_root,
)

__all__ = [
    "Inputs",
    "load_inputs",
    "read_feed",
    "read_crosswalk",
    "read_hierarchy",
    "publish_table",
    "export_table",
    "new_version",
    "commit_version",
    "append_table",
    "read_published",
    "output_root",
    "shared_root",
]
