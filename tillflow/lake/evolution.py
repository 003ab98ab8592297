"""Schema evolution for lake directories whose files gain columns over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def append_with_schema_evolution(df: DataFrame, path: str) -> None:
    """Append ``df`` to a lake directory with its own schema, leaving existing files unchanged."""
    df.write.mode("append").parquet(path)


def read_with_merged_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a directory with the merged schema of all its files, filling missing columns with null.

    Columns in ``schema`` come first and are present even if no file has them yet, so the result
    does not depend on which files exist or on listing order. Executors read the Parquet footers.
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    missing_columns = {
        c.name: F.lit(None).cast(c.dataType) for c in schema if c.name not in df.columns
    }
    extra_columns = sorted(set(df.columns) - set(schema.names))
    return df.withColumns(missing_columns).select(*schema.names, *extra_columns)
