"""Readers and writers: declared-schema table loading, delimited and XML
sources, report and text-line sinks, catalog registration."""
