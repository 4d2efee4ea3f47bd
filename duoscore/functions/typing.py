"""Strict typing of CSV text fields into the listing schema.

Spark's own casts are lenient (they trim spaces, and its date parser accepts
partial dates), so every cast is guarded by a pattern that states exactly what
a column accepts:

- integers: optionally signed digits within the 32-bit range (not '85.0', not '12,345');
- user_score: a plain decimal number, or NaN (not 'tbd');
- release_date: YYYY-MM-DD, or a bare YYYY read as January 1 (not 'Mar 4, 2019', not 'TBA');
- strings: verbatim.

An empty field is NULL in every column and is not counted as a lost value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regular expressions; \A and \z anchor at the very ends (a '$' would also
# match before a trailing line break).
INT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NAN_TEXT = "NaN"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """``text`` cast to ``data_type`` under the strict rules; NULL when it does not qualify."""
    present = text.isNotNull() & (text != "")
    if isinstance(data_type, T.StringType):
        return F.when(present, text)
    if isinstance(data_type, T.IntegerType):
        return F.when(present & text.rlike(INT_PATTERN), text.try_cast("int"))
    if isinstance(data_type, T.DoubleType):
        return (
            F.when(text == NAN_TEXT, F.lit(float("nan")))
            .when(present & text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        )
    if isinstance(data_type, T.DateType):
        return (
            F.when(present & text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
            .when(present & text.rlike(YEAR_PATTERN), F.try_to_date(F.concat(text, F.lit("-01-01")), "yyyy-MM-dd"))
        )
    raise TypeError(f"no text typing rule for {data_type}")


def lost_value(text: Column, typed: Column) -> Column:
    """True when a non-empty field became NULL on typing."""
    return text.isNotNull() & (text != "") & typed.isNull()


def typed_columns(texts: list[Column], schema: T.StructType) -> list[Column]:
    """One typed column per schema field, from the matching text column."""
    return [typed_field(t, f.dataType).alias(f.name) for t, f in zip(texts, schema.fields)]


def lost_columns(texts: list[Column], schema: T.StructType) -> Column:
    """Names of the columns whose non-empty field became NULL, in schema order."""
    flagged = [
        F.when(lost_value(t, typed_field(t, f.dataType)), F.lit(f.name)) for t, f in zip(texts, schema.fields)
    ]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())
