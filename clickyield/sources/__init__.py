"""Readers and writers: click logs, CSV export lines, the warehouse, reports."""
