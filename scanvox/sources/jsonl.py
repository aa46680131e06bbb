"""Reading JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Column that keeps the text of a line that is not a JSON object.
CORRUPT_COLUMN = "_corrupt_record"

#: Columns of the point feature table as written to JSON lines.
FEATURE_SCHEMA = (
    "partition int, offset bigint, x double, y double, z double, intensity double, "
    "red bigint, green bigint, blue bigint, distance_from_origin double, "
    "distance_2d_horizontal double, brightness_class string, red_normalized double, "
    "green_normalized double, blue_normalized double"
)


def read_jsonl(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read JSON lines, one object per line.

    Without ``schema`` the schema is inferred from the data (an extra pass);
    give one for repeated jobs.  Lines that do not parse are kept, with their
    text in ``_corrupt_record`` and other columns null.  Single-quoted
    pseudo-JSON is rejected, bare ``NaN``/``Infinity`` accepted.
    """
    reader = (spark.read.option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
              .option("allowSingleQuotes", "false")
              .option("allowNonNumericNumbers", "true"))
    if schema is not None:
        return reader.schema(schema).json(path)
    return reader.json(path)
