"""Data quality for the landing tables: audit trail, quarantine, integrity checks, profiling and rule suggestions."""
