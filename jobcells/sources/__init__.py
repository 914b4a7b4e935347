"""Readers, loaders and writers: landed tables, incremental ingest, CSV exports, versioned releases."""
