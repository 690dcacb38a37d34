"""Readers: delimited landing files, lake folders and landing listings."""

from lakeform.sources.delimited import FileGroup, escape_glob, probe_headers, read_delimited
from lakeform.sources.landing import list_landing
from lakeform.sources.lake import lake_path, read_lake

__all__ = [
    "FileGroup",
    "escape_glob",
    "lake_path",
    "list_landing",
    "probe_headers",
    "read_delimited",
    "read_lake",
]
