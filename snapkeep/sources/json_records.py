"""JSON records as table rows.

A page body is a JSON array of objects. It is parsed once as an array of
strings, which gives each object's own JSON text; fields are then read from
that text. So a JSON string arrives as is (escapes decoded, no trimming), a
JSON number as its literal text, and a missing key or an explicit null as
NULL, whatever the key order. Parsing stays in Spark's JSON reader on the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.functions.casts import fail_if
from snapkeep.functions.json_text import is_array_of_objects, is_json_array, is_json_object, numbers_as_text

_RECORD_TEXTS = T.ArrayType(T.StringType())


def record_texts(body: Column) -> Column:
    """The JSON text of each element of a JSON array body; NULL if not an array."""
    return F.when(is_json_array(body), F.from_json(numbers_as_text(body), _RECORD_TEXTS))


def record_count(body: Column) -> Column:
    """Number of elements of a JSON array body; NULL when it is not an array."""
    return F.when(is_json_array(body), F.json_array_length(body))


def string_fields(record: Column, fields: Sequence[str]) -> Column:
    """A struct of ``fields`` read as text from one JSON object's text.

    Names that differ only in case can't stand in one struct; they give a map.
    """
    if len({f.lower() for f in fields}) < len(fields):
        return F.from_json(record, T.MapType(T.StringType(), T.StringType()))
    return F.from_json(record, T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def explode_records(
    pages: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = (),
    body: str = "body",
    position_offset: Column | None = None,
    strict: bool = True,
) -> DataFrame:
    """One row per record of each page body, with ``fields`` as STRING columns.

    ``position`` is the record's 0-based index in its page, plus
    ``position_offset`` when given. With ``strict``, a body that is not a JSON
    array of objects fails the job; otherwise such a page gives no rows.
    """
    if strict:
        texts = F.from_json(numbers_as_text(F.col(body)), _RECORD_TEXTS)
        texts = fail_if(~is_array_of_objects(F.col(body)), "a page body is not a JSON array of objects", texts)
    else:
        texts = record_texts(F.col(body))
    offset = F.lit(0) if position_offset is None else position_offset
    records = pages.select(*keep, offset.alias("_offset"), F.posexplode(texts).alias("_pos", "_text"))
    if not strict:
        records = records.filter(F.json_object_keys("_text").isNotNull())
    return records.select(
        *keep, (F.col("_pos").cast("long") + F.col("_offset")).alias("position"), string_fields(F.col("_text"), fields).alias("_rec")
    ).select(*keep, "position", *[F.col("_rec")[f].alias(f) for f in fields])


def record_keys(pages: DataFrame, body: str = "body") -> DataFrame:
    """The distinct top-level keys seen in any record of the page bodies."""
    return (
        pages.select(F.explode(record_texts(F.col(body))).alias("_text"))
        .select(F.explode(F.json_object_keys("_text")).alias("key"))
        .distinct()
    )


def infer_fields(pages: DataFrame, body: str = "body") -> list[str]:
    """The union of record keys, sorted by name, as JSON schema inference lists them.

    Only the distinct key names reach the driver: one short string per field.
    """
    return sorted(r["key"] for r in record_keys(pages, body).collect())


def read_json_files(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read JSON records from files: JSON Lines, or with ``multiline`` a JSON
    array (or object) per file.

    With a declared ``schema`` the columns never depend on the data. Without
    one, the columns are the sorted union of keys found and every value stays
    text (``primitivesAsString``), so a quoted number or date is not
    reinterpreted. A malformed record fails the read.
    """
    reader = spark.read.option("mode", "FAILFAST").option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("primitivesAsString", "true")
    return reader.json(path)


def read_json_lines(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType
) -> DataFrame:
    """Read JSON Lines files with a declared schema; a line that is not a JSON
    object fails the job.

    Absent keys are NULL. String fields keep text exactly as written; a JSON
    number in a string field is its literal text. Lines are read as text and
    checked one by one (Spark's JSON reader would turn a line holding an
    array of objects into several records); blank lines are skipped.
    """
    lines = spark.read.text(path).filter(F.trim(F.col("value")) != "")
    line = fail_if(
        ~is_json_object(F.col("value")), "a JSON Lines line is not a JSON object", F.col("value")
    )
    if all(isinstance(f.dataType, T.StringType) for f in schema.fields):
        line = numbers_as_text(line)
    parsed = F.from_json(line, schema, {"mode": "FAILFAST"})
    return lines.select(parsed.alias("_rec")).select(*[F.col(f"_rec.{f.name}").alias(f.name) for f in schema.fields])


def write_json_lines(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows as JSON Lines, one object per row, NULL fields left out.

    Every line repeats the field names, so the files are compressed. One task reads a
    whole compressed file; ``rows_per_file`` keeps each small.
    """
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "true").option("compression", "gzip")
    writer.option("maxRecordsPerFile", str(rows_per_file)).json(path)
