"""Writers: whole-table replacement (JDBC or files), previews, and keyed
upserts for streaming results."""

from ledgerflow.sinks.tables import JdbcTarget, overwrite_table, preview

__all__ = ["JdbcTarget", "overwrite_table", "preview"]
