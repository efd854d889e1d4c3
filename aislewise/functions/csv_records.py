"""Strict parsing of CSV records in a string column.

Spark's built-in CSV parser is lenient: it closes unterminated quotes and accepts signs and
non-ASCII digits in numbers. Malformed records could then pass as valid events, so feeds are
validated against these rules instead:

* exactly the declared fields, separated by commas, with RFC 4180 quoting and no trimming;
* an empty field or ``NA``, quoted or not, is null;
* a number is 1-18 ASCII digits after an optional minus sign, so it always fits in 64 bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARKERS = ("", "NA")

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_TEXT_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_DIGITS = r"-?[0-9]{1,18}"
_NUMBER = rf"(?:{_DIGITS}|NA|)"
_NUMBER_FIELD = rf'"{_NUMBER}"|{_NUMBER}'


def is_number(value: Column) -> Column:
    """Check whether a string is a valid number under this module's rules; null for null input."""
    return value.rlike(rf"\A{_DIGITS}\z")


def is_record(line_col: str, schema: StructType) -> Column:
    """Check whether ``line_col`` is a well-formed record for ``schema``; null for null input."""
    patterns = (
        _TEXT_FIELD if f.dataType == StringType() else _NUMBER_FIELD for f in schema
    )
    return F.col(line_col).rlike(
        r"\A" + ",".join(f"(?:{pattern})" for pattern in patterns) + r"\z"
    )


def split_raw_fields(line_col: str) -> Column:
    """Split a well-formed record into an array of fields, preserving their quotes."""
    text = F.col(line_col)
    regex_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_TEXT_FIELD}),"), 1
    )
    return F.when(text.contains('"'), regex_fields).otherwise(F.split(text, ","))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so later filters cannot inline and re-evaluate it."""
    return F.explode(F.array(value))


def cast_fields(fields_col: str, schema: StructType) -> dict[str, Column]:
    """Unquote the output of ``split_raw_fields`` and cast it to the columns of ``schema``."""
    columns = {}
    for index, field in enumerate(schema):
        raw = F.get(fields_col, index)
        unquoted = F.replace(
            F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        text = F.when(raw.startswith('"'), unquoted).otherwise(raw)
        columns[field.name] = F.when(~text.isin(*NULL_MARKERS), text).cast(
            field.dataType
        )
    return columns


def parse_records(df: DataFrame, line_col: str, schema: StructType) -> DataFrame:
    """Add the ``schema`` columns and an ``accepted`` flag; rejected lines get all-null fields."""
    fields = evaluate_once(
        F.when(is_record(line_col, schema), split_raw_fields(line_col))
    )
    columns = {
        **cast_fields("_fields", schema),
        "accepted": F.col("_fields").isNotNull(),
    }
    return df.withColumn("_fields", fields).withColumns(columns).drop("_fields")


def parse_valid_records(
    df: DataFrame, line_col: str, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Parse the well-formed lines, returning ``keep_cols`` followed by the ``schema`` columns."""
    return (
        parse_records(df, line_col, schema)
        .where("accepted")
        .select(*keep_cols, *schema.names)
    )
