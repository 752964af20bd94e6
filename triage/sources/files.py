"""CSV and newline-delimited JSON exports that read back to the same rows.

CSV options are chosen for a lossless round trip of free text: double quotes
escape themselves, blanks are never trimmed, null is written as an unquoted
empty field and the empty string as ``""``. Text may hold line breaks, so the
reader parses multi-line records; that makes a single file unsplittable, so
exports are written as many part files instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Send times in exports: ISO-8601 in UTC with a literal Z (sessions run in UTC).
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Read-side null marker that text never holds (NUL), so that the parser's own
# null for an unquoted empty field is the only null.
_NEVER_NULL_TEXT = "\u0000"

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": ISO_SECONDS,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed UTF-8 CSV, replacing earlier output at ``path``."""
    (df.write.mode("overwrite")
       .options(**_CSV_COMMON)
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read headed CSV under a declared schema; a missing path fails the job.

    Without a schema, types are inferred, which costs an extra pass. Quoted
    empty fields read as empty strings, unquoted empty fields as null. A
    leading UTF-8 byte-order mark is skipped.
    """
    reader = (spark.read.options(**_CSV_COMMON)
              .option("multiLine", "true" if multi_line else "false")
              # Only unquoted empty fields are null; a quoted "" stays an empty string.
              .option("nullValue", _NEVER_NULL_TEXT)
              .option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_ndjson(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, replacing earlier output at ``path``.

    Non-ASCII text is written as itself; null fields are left out.
    """
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def read_ndjson(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read newline-delimited JSON under a declared schema; other keys are ignored."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
