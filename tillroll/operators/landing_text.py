"""Raw landing lines to typed sales, with rejected lines set aside.

Each input row is one line of a pipe-delimited landing file with its file
name and line number. The parsing is column expressions only (regular
expressions, ``try_`` casts), so it runs inside whole-stage code generation
with no Python in the hot path.

Rules: one trailing carriage return is dropped; empty lines and header lines
are skipped; fields split on '|' except inside a field wholly in double
quotes, which loses its quotes; an empty field is NULL. A line must have
as many fields as the feed's schema has columns, which they are bound to by
position; otherwise it is rejected as a short or long row. Values that do not parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import dates

# A field and the '|' before it: wholly in double quotes, or up to the next '|'.
_FIELD = r'\|("[^"]*"(?=\||\z)|[^|]*)'

TEXT = "_text"
FIELDS = "_fields"


def clean_lines(lines: DataFrame, ddl: str = schemas.LANDING_DDL) -> DataFrame:
    """Drop one trailing CR; skip empty and header lines; split into fields."""
    text = F.regexp_replace(F.col("Line"), "\r\\z", "")
    header = "|".join(schemas.struct(ddl).names)
    return (
        lines.select("File_Name", "Line_No", "Line", text.alias(TEXT))
        .where((F.col(TEXT) != "") & (F.col(TEXT) != header))
        .withColumn(FIELDS, F.regexp_extract_all(F.concat(F.lit("|"), TEXT), F.lit(_FIELD), F.lit(1)))
    )


def field(i: int) -> Column:
    """Field ``i`` (0-based) as text: quotes of a wholly quoted field removed, empty as NULL."""
    raw = F.col(FIELDS)[i]
    unquoted = F.when(raw.rlike(r'(?s)\A".*"\z') & (F.length(raw) >= 2),
                      F.expr(f"substring({FIELDS}[{i}], 2, length({FIELDS}[{i}]) - 2)")
                      ).otherwise(raw)
    return F.when(unquoted == "", F.lit(None).cast("string")).otherwise(unquoted)


def parse_int(text: Column) -> Column:
    """An optional '-' and ASCII digits within the int range, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number, else NULL."""
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), text.try_cast("double"))


_PARSERS = {"int": parse_int, "double": parse_decimal, "timestamp": dates.parse_sale_date}


def typed(cleaned: DataFrame, ddl: str = schemas.LANDING_DDL) -> DataFrame:
    """Lines with a field for each column of ``ddl``, bound by position, with their batch day."""
    columns = schemas.struct(ddl).fields
    values = []
    for i, column in enumerate(columns):
        parse = _PARSERS.get(column.dataType.simpleString())
        value = parse(field(i)) if parse else field(i).try_cast(column.dataType)
        values.append(value.alias(column.name))
    return cleaned.where(F.size(FIELDS) == len(columns)).select(
        *values, dates.batch_day_of(F.col("File_Name")).alias(schemas.DAY))


def rejected(cleaned: DataFrame, ddl: str = schemas.LANDING_DDL) -> DataFrame:
    """Lines with more or fewer fields than ``ddl`` has columns, with the count and the reason."""
    n, wanted = F.size(FIELDS), len(schemas.struct(ddl).fields)
    return cleaned.where(n != wanted).select(
        "File_Name", "Line_No", n.cast("int").alias("Field_Count"),
        F.when(n < wanted, F.lit("short row")).otherwise(F.lit("long row")).alias("Reject_Reason"),
        "Line",
    )
