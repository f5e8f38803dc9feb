"""Archives of feed records in JSON, ORC, CSV or Parquet, written and read back losslessly.

Spark's defaults lose information in two formats: JSON and CSV keep timestamps to
the millisecond, and CSV trims white space and reads an empty string back as
null.  The options below keep microseconds (with the UTC offset, so the instant
survives any session time zone), white space, and empty versus null.

CSV marks null with ``\\N``.  So that a value that is literally ``\\N`` still reads
back as itself, a string value that starts with a backslash gets one more
backslash in front when written, and loses it when read.  A value with line breaks is
written on one line, as ``\\=`` and the value with ``%0A``, ``%0D`` and ``%25`` for LF, CR and
``%``: each line of the file is then one record, and Spark can read a large file in
many tasks.  Only such values are changed on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_NULL = "\\N"

FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "json": {"timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"},
    "csv": {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": CSV_NULL,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "encoding": "UTF-8",
    },
    "orc": {},
    "parquet": {},
}


def archive_options(fmt: str) -> dict[str, str]:
    if fmt not in FORMAT_OPTIONS:
        raise ValueError(f"unsupported archive format {fmt!r}; use one of {sorted(FORMAT_OPTIONS)}")
    return dict(FORMAT_OPTIONS[fmt])


def _replace_all(c: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


_LINE_BREAKS = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def _to_csv_value(c: Column) -> Column:
    broken = c.contains("\n") | c.contains("\r")
    return (F.when(broken, F.concat(F.lit("\\="), _replace_all(c, _LINE_BREAKS)))
            .when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def _from_csv_value(c: Column) -> Column:
    whole = _replace_all(F.substring(c, 3, 2147483647), [(new, old) for old, new in reversed(_LINE_BREAKS)])
    return F.when(c.startswith("\\="), whole).when(c.startswith("\\\\"), F.substring(c, 2, 2147483647)).otherwise(c)


def encode_for(df: DataFrame, fmt: str) -> DataFrame:
    """Prepare rows for writing in ``fmt`` (only CSV changes anything)."""
    if fmt != "csv":
        return df
    return df.select([_to_csv_value(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def decode_from(df: DataFrame, fmt: str) -> DataFrame:
    """Undo :func:`encode_for` on rows read back."""
    if fmt != "csv":
        return df
    return df.select([_from_csv_value(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def folder_name(c: Column) -> Column:
    """A partition column's value as its folder shows it: an empty string, which Spark would read back as null, as ``~``.

    Values that start with ``~`` get another one.
    """
    return F.when((c == "") | c.startswith("~"), F.concat(F.lit("~"), c)).otherwise(c)


def from_folder_name(c: Column) -> Column:
    """Undo :func:`folder_name`.  A filter on the result still selects folders."""
    return F.regexp_replace(c, "^~", "")


def _change(df: DataFrame, columns: list[str] | None, change) -> DataFrame:
    strings = {c for c in columns or [] if isinstance(df.schema[c].dataType, StringType)}
    return df.select([change(F.col(c)).alias(c) if c in strings else F.col(c) for c in df.columns]) if strings else df


def write_archive(df: DataFrame, path: str, fmt: str = "json", partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as an archive folder.  ``partition_by`` makes one subfolder per value."""
    rows = encode_for(df, fmt)
    if partition_by:
        rows = _change(rows, partition_by, folder_name)
        # Adaptive execution gathers each partition value into few files and splits large ones.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.format(fmt).options(**archive_options(fmt)).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_archive(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "json",
                 partition_by: list[str] | None = None) -> DataFrame:
    """Read an archive folder back with an explicit schema (nothing is inferred).

    Partition columns named in ``schema`` are read from the folder names as the
    type the schema gives; columns come back in the schema's order.  Name them in ``partition_by``, as for the
    writer, so that empty strings come back too.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = spark.read.format(fmt).options(**archive_options(fmt)).schema(schema).load(path)
    return decode_from(_change(df.select(*schema.fieldNames()), partition_by, from_folder_name), fmt)
