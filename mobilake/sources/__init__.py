"""Readers and writers: lake zones, strict CSV, SQL dumps, JDBC, raw landing and catalog tables."""
