"""Restoring the stored tables from exports, older ones included.

Exports written before a column existed lack it. It comes back with its declared
default in every row, or as null where it has none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.exprs import count_if
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import SCHEMAS

# Defaults of columns, per table.
DEFAULTS = {
    "bds": {"status": "Active"},
    "campaigns": {"spend": "0", "leads_generated": "0"},
    "leads": {"status": "Open", "temperature": "Cold"},
    "calls": {"crm_logged": "0"},
    "sale_orders": {"waiver_amount": "0", "status": "Confirmed"},
    "followups": {"status": "Pending"},
    "collections": {"amount_collected": "0", "status": "Overdue"},
}

# Columns without a default that an export must have, beside the key, which comes first in each table.
REQUIRED = {
    "team_leaders": ["name"],
    "bds": ["name"],
    "campaigns": ["source"],
    "calls": ["call_timestamp"],
    "sale_orders": ["gross_amount", "net_amount", "sale_date"],
    "followups": ["scheduled_date"],
    "collections": ["amount_due", "due_date"],
}


def with_defaults(name: str, export: DataFrame) -> DataFrame:
    """The export with exactly the columns and types of table ``name``, in any
    order before. An export without a required column is refused."""
    fields = SCHEMAS[name].fields
    lacking = {fields[0].name, *REQUIRED.get(name, [])} - set(export.columns)
    if lacking:
        raise ValueError(f"export of {name} lacks {', '.join(sorted(lacking))}")
    defaults = DEFAULTS.get(name, {})
    return export.select(*[
        (F.col(f.name) if f.name in export.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name) for f in fields
    ])


def restore_tables(store: SnapshotStore, exports: dict[str, DataFrame]) -> DataFrame:
    """Publish the tables restored from ``exports`` and report on every column:
    its rows and nulls, whether the export lacked it, and the default it got."""
    store.publish({name: with_defaults(name, export) for name, export in exports.items()})

    def report(name: str, export: DataFrame) -> DataFrame:
        table = store.read(name)
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[count_if(F.col(c).isNull()).alias(f"null_{c}") for c in table.columns])
        columns = []
        for c in table.columns:
            absent = c not in export.columns
            default = DEFAULTS.get(name, {}).get(c) if absent else None
            columns.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows").alias("row_count"),
                F.col(f"null_{c}").alias("null_count"), F.lit(absent).alias("absent"), F.lit(default).cast("string").alias("default_value"),
            ))
        return counts.select(F.inline(F.array(*columns)))

    return reduce(DataFrame.unionByName, [report(name, export) for name, export in exports.items()])
