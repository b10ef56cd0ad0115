"""Text and number parsing expressions.

Missing values have three spellings in the raw data: SQL NULL, a floating
point NaN and, in CSV text, an empty field.  These helpers turn each into
NULL so that the aggregate functions skip them consistently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

# A plain decimal integer: optional sign, then digits only.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def plain_int32(text: Column | str) -> Column:
    """Text read as a 32-bit integer when it is a plain decimal integer, else NULL.

    Invoice numbers such as ``C10000012`` (cancellations) become NULL and
    their rows are kept; numbers beyond the 32-bit range also give NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(PLAIN_INTEGER_PATTERN), c.try_cast("int"))


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_missing(c: Column | str, data_type: DataType | None = None) -> Column:
    """True when the value is NULL or, for floating-point columns, NaN."""
    c = F.col(c) if isinstance(c, str) else c
    if data_type is not None and not is_floating(data_type):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """Floating-point NaN as NULL; other values unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def decimal_text(text: Column) -> Column:
    """Text that writes a number in decimal digits as a double; NULL for other text, such as NaN or 1.5d."""
    return F.when(text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), text.try_cast("double"))


def blank_to_null_double(text: Column | str) -> Column:
    """CSV text as a double: an empty field is NULL, other text must parse.

    Text that is not a number fails the job instead of silently becoming
    NULL, whatever the session's ANSI setting.
    """
    c = F.col(text) if isinstance(text, str) else text
    present = F.nullif(c, F.lit(""))
    parsed = decimal_text(present)
    return F.when(present.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not a number: "), present)).cast("double")
                  ).otherwise(parsed)


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Fractional epoch seconds as a timestamp, rounded to the microsecond.

    The value is taken as seconds (not milliseconds) after 1970-01-01 UTC.
    A value outside the timestamp range (or NaN) gives NULL rather than
    failing the job.
    """
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(F.round(c * F.lit(1_000_000.0)).try_cast("long"))


def json_object(text: Column | str, fields: StructType) -> Column:
    """Fields of a JSON text; NULL unless the whole text is one valid JSON object.

    White space around the object is allowed, any other text is not.  Of a key
    that occurs twice, the last value counts.
    """
    c = F.col(text) if isinstance(text, str) else text
    # As the first of two array elements, the text is checked to its end: a second
    # object, a missing bracket or one too many changes the length of the array.
    elements = F.from_json(F.concat(F.lit("["), c, F.lit(",null]")), ArrayType(fields), {"allowSingleQuotes": "false"})
    # a filter hands the elements on, so that the text is parsed once
    return F.get(F.get(F.filter(F.array(elements), lambda found: F.size(found) == 2), F.lit(0)), F.lit(0))


def worked_out(value: Column) -> Column:
    """A selected column that later steps, filters included, use without working it out again."""
    return F.explode_outer(F.array(value))
