"""CSV exports landed as a table with one row per CSV record.

A row holds one complete RFC 4180 record (a quoted field may contain commas,
doubled quotes and line breaks), its export and its position in the export;
position 0 is the export's header. Records are split into fields with one
regular expression and typed with the strict rules of
:mod:`duoscore.functions.typing`. Every record is parsed on its own, so the
work spreads over all tasks however large a single export is, and each typed
row keeps where it came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duoscore.functions.typing import lost_columns, typed_columns
from duoscore.schema import LISTING_SCHEMA

# A field after a separator: either a quoted field ("..." with "" for a quote
# inside) or a run of non-separator characters. Possessive quantifiers keep the
# matcher from backtracking on long fields.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
HEADER_RECORD_NO = 0


def split_record(record: Column | str) -> Column:
    """The fields of one CSV record as an array of strings, quotes removed.

    A separator is put in front of the record so that every field, the first
    included, is matched after a comma.
    """
    record = F.col(record) if isinstance(record, str) else record
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(raw, unquote)


def _field_texts(fields: Column, schema: T.StructType) -> list[Column]:
    # try_element_at gives NULL past the end, so missing trailing fields are NULL.
    return [F.try_element_at(fields, F.lit(i + 1)) for i in range(len(schema.fields))]


def parsed_records(records: DataFrame) -> DataFrame:
    """Data records (headers removed) with their field array: export_id, record_no, fields.

    The array comes out of a generator (``inline`` over a one-element array), so
    it is an attribute of its own: filters and projections downstream read it,
    instead of having the optimizer substitute the split into each of their
    many references and run the regular expression once per reference.
    """
    one = F.array(F.struct(split_record("record").alias("fields")))
    return records.where(F.col("record_no") != HEADER_RECORD_NO).select(
        "export_id", "record_no", F.inline(one)
    )


def typed_records(records: DataFrame, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """The data records typed into ``schema`` by position; extra fields are dropped."""
    parsed = parsed_records(records)
    return parsed.select(*typed_columns(_field_texts(F.col("fields"), schema), schema))


def checked_records(records: DataFrame, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """The typed data records, each after where it came from and how well it typed.

    The first columns are export_id, record_no, num_fields and bad_columns (names of
    columns whose non-empty field became NULL, in schema order; empty if none).
    """
    parsed = parsed_records(records)
    texts = _field_texts(F.col("fields"), schema)
    return parsed.select(
        "export_id",
        "record_no",
        F.size("fields").cast("int").alias("num_fields"),
        lost_columns(texts, schema).alias("bad_columns"),
        *typed_columns(texts, schema),
    )


def typing_rejects(checked: DataFrame, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """Of checked records, those with a field count other than the schema's or a lost value."""
    return checked.select("export_id", "record_no", "num_fields", "bad_columns").where(
        (F.col("num_fields") != len(schema.fields)) | (F.size("bad_columns") > 0)
    )
