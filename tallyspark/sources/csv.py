"""CSV exchange files with a header, read back with declared types.

Text must survive unchanged - leading and trailing spaces, commas, quotes,
apostrophes, newlines and any Unicode - so whitespace trimming is turned off
and quoted fields may span lines.  Reads never infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written for NULL (U+2400, the symbol for null).  Text that starts with this
# character gets one more of it in the file, so it never reads back as NULL; an
# empty string is written as "" and stays an empty string.
NULL_TOKEN = "\u2400"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def _text_columns(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to text that starts with the NULL token."""
    return df.withColumns({f.name: F.when(F.col(f"`{f.name}`").startswith(NULL_TOKEN), change(F.col(f"`{f.name}`")))
                           .otherwise(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.StringType)})


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as a CSV folder with a header row, replacing old contents.

    Every field is quoted, so text that looks like the NULL token or contains
    separators or line breaks reads back unchanged.  Readers tell a ``compression``
    such as gzip by the names of the files.
    """
    df = _text_columns(df, lambda text: F.concat(F.lit(NULL_TOKEN), text))
    df.write.mode("overwrite").options(**_OPTIONS).option("quoteAll", "true").csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    ``multiLine`` lets quoted fields hold line breaks; each file is then read
    by one task, so the writer's partitioning sets the read parallelism.
    """
    read = (spark.read.schema(schema).options(**_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return _text_columns(read, lambda text: F.substr(text, F.lit(2)))
