"""Batch and incremental load jobs built from contracts, readers and sinks."""

from lakeform.jobs.load import LoadReport, conform_files, load_append, load_replace

__all__ = ["LoadReport", "conform_files", "load_append", "load_replace"]
