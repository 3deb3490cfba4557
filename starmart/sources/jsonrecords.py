"""Typed extraction of JSON records held as text.

Each record is parsed once into Spark's VARIANT type (JVM-side, no Python),
then every target column is taken from its JSON path and converted to the
declared type.  A record that is not one complete JSON object, or whose
value at a mapped path does not convert, is marked bad with a reason naming
the first failing column, so loads can quarantine it instead of failing
blind.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import whole_units_decimal

MALFORMED = "malformed"


@dataclass(frozen=True)
class JsonColumn:
    """One target column: its name, declared Spark type, JSON path and rules.

    ``numbers_only`` rejects JSON strings for numeric columns; ``required``
    rejects absent keys and JSON null (reported as ``missing:<name>``);
    ``max_bytes`` rejects text longer than that many UTF-8 bytes, as a
    bounded VARCHAR column would."""

    name: str
    dtype: str
    path: str
    required: bool = False
    numbers_only: bool = False
    max_bytes: int | None = None


_SIMPLE_KEY = [
    re.compile(r"^\$\['((?:[^'\\]|\\.)*)'\]$"),
    re.compile(r'^\$\["((?:[^"\\]|\\.)*)"\]$'),
    re.compile(r"^\$\.([A-Za-z_][A-Za-z0-9_]*)$"),
]


def top_level_key(path: str) -> str | None:
    """The key of a one-step path such as ``$['sessionId']`` or ``$.ts``."""
    for pattern in _SIMPLE_KEY:
        m = pattern.match(path.strip())
        if m:
            return m.group(1)
    return None


def _raw_number_text(raw: Column, key: str) -> Column:
    """The number as written after ``"key":`` in the raw text, or NULL.

    Spark's JSON readers re-print fractional numbers (1757589443386.0 becomes
    1757589443386 or 1.757589443386E12); a number loaded into a text column
    must keep its JSON text, so it is read back from the source."""
    pattern = r'[{,]\s*"' + re.escape(key) + r'"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]'
    found = F.regexp_extract(raw, pattern, 1)
    return F.when(found != "", found)


_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FRACTIONAL = ("DOUBLE", "FLOAT")


def _is_fraction(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin(*_FRACTIONAL)


def _typed_value(value: Column, kind: Column, raw_number: Column | None, col: JsonColumn) -> tuple[Column, Column, Column]:
    """(typed value, present, bad) of one column from its extracted VARIANT
    ``value``, that value's type name ``kind`` and, for text columns, the
    number as written in the source when the value is fractional."""
    present = value.isNotNull() & (kind != "VOID")
    is_number = kind.isin(*_INTEGRAL) | _is_fraction(kind)
    if col.dtype == "string":
        printed = F.try_variant_get(value, "$", "string")
        if raw_number is not None:
            # Keep the source text only when it denotes the same number.
            same = raw_number.try_cast("double") == F.try_variant_get(value, "$", "double")
            text = F.when(raw_number.isNotNull() & same, raw_number).otherwise(printed)
        else:
            text = printed
        bad = kind.startswith("OBJECT") | kind.startswith("ARRAY")
        if col.max_bytes is not None:
            bad = bad | (F.octet_length(text) > col.max_bytes)
        return F.when(present, text), present, present & bad
    allowed = is_number if col.numbers_only else (is_number | (kind == "STRING"))
    if col.dtype in ("int", "bigint"):
        as_int = F.try_variant_get(value, "$", col.dtype)
        as_double = F.try_variant_get(value, "$", "double")
        # Only a non-integer JSON value can carry a fraction.
        fractional = F.when(
            ~kind.isin(*_INTEGRAL), as_double.isNotNull() & (as_double != as_int.cast("double"))
        ).otherwise(F.lit(False))
        bad = present & (as_int.isNull() | fractional | ~allowed)
        return F.when(present & ~bad, as_int), present, bad
    if col.dtype.startswith("decimal"):
        truncated = whole_units_decimal(F.try_variant_get(value, "$", "double"))
        bad = present & (truncated.isNull() | ~allowed)
        return F.when(present & ~bad, truncated), present, bad
    raise ValueError(f"unsupported column type {col.dtype}")


def with_typed_columns(df: DataFrame, raw_col: str, record_col: str, columns: list[JsonColumn],
                       guard: bool = True) -> DataFrame:
    """Adds the typed columns and ``reason`` (NULL when the record is good).

    ``record_col`` holds a VARIANT object; the reason names the first failing
    column in the given order.  Values, their type names and source number
    texts are extracted in their own projections so each is computed once
    per record.  With ``guard``, the typed row is emitted through a
    generator, so that filters on ``reason`` or the values stop there instead
    of being rewritten by predicate pushdown into many copies of the parsing
    expressions; callers that write the result straight away can skip it."""
    vals = [f"_v{i}" for i in range(len(columns))]
    kinds = [f"_k{i}" for i in range(len(columns))]
    nums = [f"_n{i}" for i in range(len(columns))]
    extracted = df.select(
        "*", *[F.variant_get(F.col(record_col), c.path, "variant").alias(v) for c, v in zip(columns, vals)]
    )
    kinded = extracted.select("*", *[F.schema_of_variant(F.col(v)).alias(k) for v, k in zip(vals, kinds)])
    number_cols, has_number = [], {}
    for col, k, nm in zip(columns, kinds, nums):
        key = top_level_key(col.path) if col.dtype == "string" else None
        if key is not None:
            number_cols.append(F.when(_is_fraction(F.col(k)), _raw_number_text(F.col(raw_col), key)).alias(nm))
            has_number[nm] = True
    numbered = kinded.select("*", *number_cols)
    values, reasons = [], []
    for col, v, k, nm in zip(columns, vals, kinds, nums):
        value, present, bad = _typed_value(F.col(v), F.col(k), F.col(nm) if nm in has_number else None, col)
        values.append(value.cast(col.dtype).alias(col.name))
        reasons.append(F.when(bad, F.lit(f"bad_value:{col.name}")))
        if col.required:
            reasons.append(F.when(~present, F.lit(f"missing:{col.name}")))
    outputs = [*[F.col(c) for c in df.columns], *values, F.coalesce(*reasons).alias("reason")]
    if guard:
        return numbered.select(F.inline(F.array(F.struct(*outputs))))
    return numbered.select(*outputs)


def is_object(v: Column, path: str = "$") -> Column:
    """Whether the VARIANT value at ``path`` is a JSON object: only an
    object converts to a struct (a one-field struct is the cheapest)."""
    return F.try_variant_get(v, path, "struct<`__probe`: int>").isNotNull()


def parse_single_object(text: Column) -> tuple[Column, Column]:
    """(record, ok): the VARIANT of a text holding exactly one JSON object.

    The text is parsed as the first element of an array whose second is the
    text's length: anything after the object, which the parser alone would
    drop silently, moves or hides that second element."""
    length = F.char_length(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), length.cast("string"), F.lit("]")))
    record = F.variant_get(wrapped, "$[0]", "variant")
    whole = (F.try_variant_get(wrapped, "$[1]", "int") == length) & F.variant_get(wrapped, "$[2]", "variant").isNull()
    ok = wrapped.isNotNull() & is_object(wrapped, "$[0]") & whole
    return record, F.coalesce(ok, F.lit(False))


#: Text up to the end of an object that another one follows; braces within
#: strings don't count.
BETWEEN_OBJECTS = r'\G((?:[^"}]++|"(?:[^"\\]|\\.)*+"|\}(?!\s*\{))*+\})\s*(?=\{)'


def parse_object_sequence(text: Column) -> Column:
    """An ``array<variant>`` of the JSON objects in a text holding one or more
    complete objects separated by white space, or NULL when it is not that."""
    length, gaps = F.char_length(text), F.regexp_count(text, F.lit(BETWEEN_OBJECTS))
    joined = F.regexp_replace(text, BETWEEN_OBJECTS, "$1,")
    parsed = F.try_parse_json(F.concat(F.lit("["), joined, F.lit(","), length.cast("string"), F.lit("]")))
    items = F.try_variant_get(parsed, "$", "array<variant>")
    # One object more than gaps between them, then the length and nothing else.
    whole = (F.size(items) == gaps + 2) & (F.try_variant_get(F.get(items, gaps + 1), "$", "int") == length)
    objects = F.slice(items, F.lit(1), gaps + 1)
    return F.when(whole & F.forall(objects, lambda v: is_object(v)), objects)


def with_parsed(df: DataFrame, text_col: str, columns: list[JsonColumn], guard: bool = True) -> DataFrame:
    """Adds the typed columns and ``reason`` for a column of one-object texts."""
    record, ok = parse_single_object(F.col(text_col))
    staged = df.select("*", record.alias("_record"), ok.alias("_ok"))
    typed = with_typed_columns(staged, text_col, "_record", columns, guard=guard)
    return typed.withColumn(
        "reason", F.when(~F.col("_ok"), F.lit(MALFORMED)).otherwise(F.col("reason"))
    ).drop("_record", "_ok")


def spread(df: DataFrame) -> DataFrame:
    """Deals the rows of an input out evenly, since parsing costs far more than
    moving them.  Stored files are split by size and at row groups, so some
    tasks would get several times the rows of others, or a few tasks more than
    there are cores a second turn.  A small input gets a task for each core, a
    larger one at least three, so that a slow core holds up little."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    return df.repartition(cores if partitions < cores else max(partitions, 3 * cores))
