"""Readers for the export, the catalog and the venue rules; CSV snapshots; publishing."""
from roster_engine.sources.tables import (
    CATALOG_COLUMNS,
    SIGNUP_EXPORT_COLUMNS,
    load_table,
    read_catalog_csv,
    read_shift_catalog,
    read_signup_csv,
    read_signup_export,
    read_venue_rules,
    type_signup_export,
)

__all__ = [
    "CATALOG_COLUMNS",
    "SIGNUP_EXPORT_COLUMNS",
    "load_table",
    "read_catalog_csv",
    "read_shift_catalog",
    "read_signup_csv",
    "read_signup_export",
    "read_venue_rules",
    "type_signup_export",
]
