"""Uploaded CSV files held as lines: records, fields, and per-table checks.

Files arrive as rows ``(uri, line_no, line)``. Splitting, unquoting and type
checks are built-in expressions (regular expressions and higher-order array
functions), so they run inside whole-stage codegen with no Python per row.
No step groups a whole file into one task: the only per-file aggregate is the
last line number, which aggregates partially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import WAREHOUSE_TABLES

# One CSV field per match: a quoted field (doubled quotes inside) or a run of
# non-comma characters, each followed by a comma. The repeats never give
# characters back, so a field may have any length.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'

# A double: optional sign, digits with an optional point, optional exponent; or NaN.
DOUBLE_PATTERN = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
# A bigint: optional sign and digits only.
BIGINT_PATTERN = r"^[+-]?[0-9]+$"
# A date: YYYY-MM-DD, and a real calendar day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

def _unquote_field(x: Column) -> Column:
    """Quoted fields lose their quotes and un-double inner quotes; an empty unquoted field is NULL."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.regexp_replace(x.substr(F.lit(2), F.length(x) - F.lit(2)), '""', '"')
    return F.when(quoted, inner).when(x == "", F.lit(None).cast("string")).otherwise(x)


def split_fields(line) -> Column:
    """The fields of one CSV line as an array of strings (NULL for empty unquoted fields)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1), _unquote_field)


def upload_records(lines: DataFrame) -> DataFrame:
    """One row per record: ``uri, line_no, fields, n_fields``.

    A trailing carriage return is dropped from each line. The first line of a
    file is skipped whatever it holds, a final empty line is ignored, and
    every other line is one record.
    """
    text = F.regexp_replace("line", "\r$", "")
    df = lines.select("uri", "line_no", text.alias("text"))
    last = lines.groupBy("uri").agg(F.max("line_no").alias("last_line"))
    df = df.join(last, "uri", "left").where(
        (F.col("line_no") > 1)
        & ~((F.col("line_no") == F.col("last_line")) & (F.col("text") == ""))
    )
    return df.select(
        "uri", "line_no", split_fields("text").alias("fields"),
    ).withColumn("n_fields", F.size("fields").cast("int"))


def column_types(table_id: str) -> list[tuple[str, str]]:
    """``(column, type name)`` of a warehouse table, in position order."""
    schema = WAREHOUSE_TABLES[table_id]
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def fits(value: Column, type_name: Column) -> Column:
    """Whether a field fits a column type; NULL fits every column."""
    return (
        value.isNull()
        | (type_name == "string")
        | ((type_name == "double") & value.rlike(DOUBLE_PATTERN))
        | ((type_name == "bigint") & value.rlike(BIGINT_PATTERN)
           & value.try_cast("bigint").isNotNull())
        | ((type_name == "date") & value.rlike(DATE_PATTERN)
           & F.try_to_date(value, "yyyy-MM-dd").isNotNull())
    )


def targets_frame(records: DataFrame) -> DataFrame:
    """Every record paired with every target table, with the table's column layout.

    The pairing is an ``explode`` of a literal array of the (two) target
    tables, so each record yields one row per table.
    """
    layouts = [
        F.struct(
            F.lit(t).alias("table_id"),
            F.array(*[F.lit(n) for n, _ in column_types(t)]).alias("columns"),
            F.array(*[F.lit(ty) for _, ty in column_types(t)]).alias("types"),
        )
        for t in WAREHOUSE_TABLES
    ]
    return records.select("*", F.explode(F.array(*layouts)).alias("target")).select(
        "uri", "line_no", "fields", "n_fields",
        "target.table_id", "target.columns", "target.types",
    )


def checked_records(records: DataFrame) -> DataFrame:
    """Each record against each target: ``reason`` (NULL when it fits), ``column``, ``value``."""
    df = targets_frame(records)
    count_ok = F.col("n_fields") == F.size("types")
    fit_flags = F.transform("fields", lambda x, i: fits(x, F.element_at("types", i + 1)))
    first_bad = F.array_position(fit_flags, False)
    df = df.withColumn("first_bad", F.when(count_ok, first_bad).otherwise(F.lit(0)))
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(F.col("first_bad") > 0, F.lit("bad_value"))
    )
    bad_pos = F.col("first_bad").cast("int")
    return df.select(
        "uri", "table_id", "line_no", "fields", "n_fields",
        reason.alias("reason"),
        F.when(reason == "bad_value", F.element_at("columns", bad_pos)).alias("column"),
        F.when(reason == "bad_value", F.element_at("fields", bad_pos)).alias("value"),
    )


def upload_quarantine(records: DataFrame) -> DataFrame:
    """Every record that cannot load into a target table, with the reason."""
    return checked_records(records).where(F.col("reason").isNotNull()).select(
        "uri", "table_id", "line_no", "reason", "column", "value")


def upload_file_check(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per file and target table: records, bad records, first bad line, loadable.

    Files with no records still get a row per target (0 records, loadable).
    """
    records = upload_records(lines) if records is None else records
    checked = checked_records(records)
    per_file = checked.groupBy("uri", "table_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("bad_records"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
    )
    files = lines.select("uri").distinct().select(
        "uri", F.explode(F.array(*[F.lit(t) for t in WAREHOUSE_TABLES])).alias("table_id"))
    out = files.join(per_file, ["uri", "table_id"], "left").select(
        "uri", "table_id",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
    )
    return out.withColumn("loadable", F.col("bad_records") == 0)


def typed_records(records: DataFrame, table_id: str) -> DataFrame:
    """Records of loadable files cast to a table's columns by position."""
    cols = []
    for i, (name, ty) in enumerate(column_types(table_id)):
        v = F.element_at("fields", i + 1)
        if ty == "date":
            cols.append(F.to_date(v, "yyyy-MM-dd").alias(name))
        elif ty == "string":
            cols.append(v.alias(name))
        else:
            cols.append(v.cast(ty).alias(name))
    return records.select(*cols)
