"""Reading raw claims tables and writing landed tables and reports."""

from claimlens.sources.tables import (
    CLAIMS_TABLES, MONEY_COLUMNS, ClaimsTables, MissingTableError, read_table)

__all__ = ["CLAIMS_TABLES", "MONEY_COLUMNS", "ClaimsTables", "MissingTableError", "read_table"]
