"""Loading a dump into a typed table with a quarantine of malformed lines.

One parse feeds both outputs: the parsed attributes (a few short strings per
record, far smaller than the raw lines) are persisted, the well-formed
records are written to the table and the rejected lines, with a reason, to
the quarantine. Both writes refuse to overwrite existing folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userseg.sources import dump, sinks


def load_table(lines: DataFrame, fields: Sequence[str], table_out: str, quarantine_out: str) -> DataFrame:
    """Write well-formed records to ``table_out`` and bad record lines to ``quarantine_out``.

    Returns the table read back: one row per well-formed record line, the
    attributes as unconverted text.
    """
    spark = lines.sparkSession
    sinks.refuse_existing(spark, [table_out, quarantine_out])
    parsed = dump.parse_records(lines, fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parsed.where(F.col(dump.CORRUPT).isNull()).select(*fields)
        good.write.mode("errorifexists").parquet(table_out)
        bad = parsed.where(F.col(dump.CORRUPT).isNotNull()).select(
            F.col(dump.CORRUPT).alias("value"), dump.corruption_reason(F.col(dump.CORRUPT)).alias("reason")
        )
        bad.write.mode("errorifexists").parquet(quarantine_out)
    finally:
        parsed.unpersist()
    return spark.read.schema(good.schema).parquet(table_out)


def read_quarantine(spark, path: str) -> DataFrame:
    return spark.read.schema("value string, reason string").parquet(path)
