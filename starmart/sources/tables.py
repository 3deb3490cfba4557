"""Catalog tables of one warehouse database: create, drop, append and the
storage layout of each table.

The fact table is bucketed by ``song_id`` and sorted by
(``start_time``, ``session_id``) within buckets, so rows of one song are
stored together and joins on ``song_id`` against another table bucketed the
same way need no shuffle.  Dimensions are range-partitioned and sorted by
their key, which keeps Parquet min/max statistics tight for key lookups.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import conform
from starmart.operators.keys import assign_row_ids
from starmart.operators.materialize import materialize
from starmart.session import settings
from starmart.spec import TableSpec


def replace_partition(df: DataFrame, table: str, **partition: str | int) -> None:
    """Makes ``df`` the rows of one partition, named in full; others are not
    touched, whatever the session's overwrite mode or other running writes."""
    named = ", ".join(f"`{c}` = {v!r}" for c, v in partition.items())
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({named}) SELECT * FROM {{rows}}", rows=df)


class Warehouse:
    """One database of the session catalog that holds the seven tables."""

    def __init__(self, spark: SparkSession, database: str | None = None, location: str | None = None,
                 buckets: int = 4):
        """``buckets`` cuts each day of the fact by song; a bucket is written as
        as many files as its size asks for.  The default suits days of some
        gigabytes.  It holds when the table is created, not afterwards."""
        self.spark = spark
        self.database = database or f"starmart_{uuid.uuid4().hex[:12]}"
        self.buckets = buckets
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """The stored table; its file listing is refreshed first, since writes
        from streaming micro-batches run in other sessions."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def rows(self, spec: TableSpec) -> DataFrame:
        """The stored table with only its declared columns (no derived
        partition column)."""
        return self.table(spec.name).select(*spec.column_names)

    # --- schema reset ---------------------------------------------------------

    def bucket_count(self, spec: TableSpec) -> int:
        """Buckets of a bucketed table: as stored when the table exists, else
        the configured number."""
        if self.exists(spec.name):
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(spec.name)}").collect():
                if row.col_name == "Num Buckets":
                    return int(row.data_type)
        return self.buckets

    def create_table(self, spec: TableSpec) -> None:
        """CREATE TABLE IF NOT EXISTS with the declared columns and layout."""
        layout, ddl = "", spec.ddl()
        if spec.partition:
            ddl += f", `{spec.partition}` {'date' if spec.date_partition else 'string'}"
            layout += f" PARTITIONED BY ({spec.partition})"
        if spec.bucket_by:
            sort = f" SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
            layout += f" CLUSTERED BY ({spec.bucket_by}){sort} INTO {self.bucket_count(spec)} BUCKETS"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({ddl}) USING parquet{layout}")

    def drop_table(self, spec: TableSpec) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")

    def create_tables(self, specs) -> None:
        for spec in specs:
            self.create_table(spec)

    def drop_tables(self, specs) -> None:
        for spec in specs:
            self.drop_table(spec)

    # --- writes ---------------------------------------------------------------

    def laid_out(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Rows arranged for the table's layout before the write.

        Date-partitioned tables get their date column.  Bucketed tables: the
        rows of a day and bucket are brought together, and Spark splits or
        joins these groups to tasks of like size, so a hot song or day is
        written by several; the write sorts each file.  Sorted tables: a
        distributed sort on the key."""
        if spec.date_partition:
            part, source = spec.date_partition
            df = df.withColumn(part, F.to_date(F.col(source)))
        if spec.bucket_by:
            bucket = F.pmod(F.hash(F.col(spec.bucket_by)), F.lit(self.bucket_count(spec)))
            days = [F.col(spec.date_partition[0])] if spec.date_partition else []
            return df.withColumn("_bucket", bucket).hint("rebalance", *days, F.col("_bucket")).drop("_bucket")
        if spec.sort_by:
            return df.orderBy(*[F.col(c).asc_nulls_first() for c in spec.sort_by])
        return df

    def append(self, spec: TableSpec, df: DataFrame, load_id: str = "batch") -> None:
        """Adds rows given with the declared column names, NOT NULL enforced.
        Staged rows become part of the load ``load_id``."""
        typed = conform(df, spec)
        self.create_table(spec)
        if spec.load_partition:
            typed = typed.withColumn(spec.load_partition, F.lit(load_id))
        self.laid_out(spec, typed).write.insertInto(self.name(spec.name))

    def replace_load(self, spec: TableSpec, df: DataFrame, load_id: str) -> None:
        """Makes ``df`` the staged rows of one load; others are not touched."""
        self.create_table(spec)
        replace_partition(conform(df, spec), self.name(spec.name), **{spec.load_partition: load_id})

    def insert_select(self, spec: TableSpec, columns: list[str], result: DataFrame) -> None:
        """INSERT INTO table (columns) SELECT: the n-th column of ``result`` fills
        the n-th of ``columns``, whatever it is called, converted to its type.

        An identity column that is not listed gets ids above the stored ones,
        in the order of the other columns; other unlisted columns are NULL.  A
        list that doesn't fit the result or the table, or NULL in a required
        column, fails and adds nothing.  Two inserts at the same time could
        give the same ids, so run them one after the other."""
        unknown = [c for c in columns if c not in spec.column_names]
        if unknown or len(set(columns)) != len(columns):
            raise ValueError(f"{spec.name}: the column list names {unknown or 'a column twice'}")
        if len(columns) != len(result.columns):
            raise ValueError(f"{spec.name}: {len(columns)} columns are listed, but the result has {len(result.columns)}")
        generated = spec.identity if spec.identity not in columns else None
        rows = result.toDF(*columns)
        rows = rows.select(*(F.col(c) if c in columns else F.lit(None).alias(c) for c in spec.column_names if c != generated))
        if generated:
            # The rows are checked and written to one side before they are numbered.
            checked = conform(rows, spec, without=generated)
            rows = assign_row_ids(checked, generated, checked.columns, start=self.next_id(spec))
        self.append(spec, rows)

    def next_id(self, spec: TableSpec) -> int:
        """One above the largest stored identity, so that new ids are unique."""
        top = self.table(spec.name).agg(F.max(spec.identity)).first()[0] if self.exists(spec.name) else None
        return 0 if top is None else int(top) + 1

    def delete_rows(self, spec: TableSpec, keys: DataFrame) -> int:
        """Removes the rows whose values in the columns of ``keys`` are among
        them, and returns how many.  NULL equals no key.

        Only partitions that hold such rows are written anew; a table without
        partitions is one.  What stays is first written to one side."""
        stored, part, by = self.table(spec.name), spec.partition, keys.columns
        found = stored.join(keys, by, "left_semi")
        hit = found.groupBy(*([part] if part else [])).agg(F.count(F.lit(1)).alias("n")).filter("n > 0").collect()
        if not hit:
            return 0
        if not part:
            self.overwrite(spec, materialize(stored.join(keys, by, "left_anti"), "remaining"))
            return hit[0]["n"]
        values = [r[part] for r in hit]
        touched = F.col(part).isin([v for v in values if v is not None]) | (F.col(part).isNull() & F.lit(None in values))
        remaining = materialize(stored.where(touched).join(keys, by, "left_anti").select(*stored.columns), "remaining")
        with settings(self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            self.laid_out(spec, remaining).write.insertInto(self.name(spec.name), overwrite=True)
        left = {r[0] for r in remaining.select(part).distinct().collect()}
        for value in values:  # partitions of which nothing is left
            if value not in left:
                named = "null" if value is None else f"'{value}'"
                self.spark.sql(f"ALTER TABLE {self.name(spec.name)} DROP IF EXISTS PARTITION (`{part}` = {named})")
        return sum(r["n"] for r in hit)

    def overwrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Replaces the table's rows.  ``df`` must not read the same table;
        checkpoint it first when it does."""
        typed = conform(df, spec)
        self.create_table(spec)
        self.laid_out(spec, typed).write.insertInto(self.name(spec.name), overwrite=True)

    def append_rows(self, table: str, df: DataFrame) -> None:
        """Appends to a plain side table (reports, quarantines, bookkeeping),
        creating it on first use."""
        if self.exists(table):
            df.write.insertInto(self.name(table))
        else:
            df.write.format("parquet").saveAsTable(self.name(table))

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Makes ``df`` the rows of a plain side table."""
        df.write.format("parquet").mode("overwrite").saveAsTable(self.name(table))

    def row_count(self, table: str):
        return self.table(table).count()
