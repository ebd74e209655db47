"""What a catalog sync harvests and how it enriches entities."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column

from tarmac.functions.predicates import matches_any

# relkind codes harvested as tables and as views, and the entity type of each.
TABLE_KINDS = {"r": "Regular", "p": "Partitioned"}
VIEW_KINDS = {"v": "View", "m": "MaterializedView"}
# Relations of this type mark dropped columns.
DROPPED_COLUMN_TYPE = "-"

@dataclass(frozen=True)
class SyncConfig:
    """What a catalog sync harvests and how it enriches entities."""

    service: str = "demo_postgres"
    schema_patterns: tuple[str, ...] = ("^bookings$", "^public_staging$", "^public_marts$")
    include_tables: bool = True
    include_views: bool = True
    mark_deleted: bool = True
    overwrite_descriptions: bool = True
    tag_classification: str = "dbt_tags"
    node_types: tuple[str, ...] = field(default=("model", "source"))

    def kinds(self) -> dict[str, str]:
        out: dict[str, str] = {}
        if self.include_tables:
            out.update(TABLE_KINDS)
        if self.include_views:
            out.update(VIEW_KINDS)
        return out

    def in_scope(self, schema_col: Column) -> Column:
        return matches_any(schema_col, self.schema_patterns, ignore_case=True)


DEFAULT_SYNC = SyncConfig()
