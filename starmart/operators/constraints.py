"""Constraint operators: NOT NULL enforcement on writes and the key audit.

Parquet tables accept NOT NULL in DDL but store NULLs anyway, so every write
goes through ``enforce_not_null``; uniqueness of declared keys is not
enforced (as in the warehouse) but reported by ``primary_key_audit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import whole_units_decimal
from starmart.spec import TableSpec


def enforce_not_null(df: DataFrame, columns: list[str] | tuple[str, ...], table: str = "") -> DataFrame:
    """Fails the job on the first NULL in a required column.

    The check is a projection (``raise_error`` inside the write), so it costs
    no extra pass over the data."""
    checked = []
    for c in df.columns:
        if c in columns:
            msg = f"NOT NULL violated: {table}.{c}" if table else f"NOT NULL violated: {c}"
            checked.append(F.coalesce(F.col(c), F.raise_error(F.lit(msg)).cast(df.schema[c].dataType)).alias(c))
        else:
            checked.append(F.col(c))
    return df.select(*checked)


def coerce_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Converts columns to the table's declared types, in declared order.
    Scale-0 decimals are truncated toward zero (a plain cast would round)."""
    out = []
    for c, t in spec.columns:
        if t.startswith("decimal") and t.endswith(",0)"):
            out.append(whole_units_decimal(F.col(c)).cast(t).alias(c))
        else:
            out.append(F.col(c).cast(t).alias(c))
    return df.select(*out)


def conform(df: DataFrame, spec: TableSpec, without: str | None = None) -> DataFrame:
    """Casts and orders columns as the table declares and enforces NOT NULL;
    the column ``without`` is left out."""
    typed = df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns if c != without])
    return enforce_not_null(typed, spec.not_null, spec.name)


def primary_key_audit(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """(table_name, key_value, row_count) for every declared key value held by
    more than one row, and one row per table with NULL keys.

    Counting is a partial-then-final aggregation, so a hot key value is
    combined map-side before the shuffle."""
    parts = []
    for name, df in tables.items():
        key = keys[name]
        counted = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.where((F.col("row_count") > 1) | F.col("key_value").isNull()).select(
                F.lit(name).alias("table_name"), "key_value", "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
