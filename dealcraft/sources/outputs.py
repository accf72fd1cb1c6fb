"""Writing job outputs and finding earlier ones.

Outputs are directories written by Spark, replaced as a whole (``mode("overwrite")``).
Spark marks a finished write with a ``_SUCCESS`` file, which is how a restarted job tells
a complete output from one cut short. Paths go through Hadoop's FileSystem, so the same
code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealcraft.sources.tables import typed


def write_parquet_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_table(df: DataFrame, path: str, single_file: bool = False, compressed: bool = False) -> None:
    """Write ``df`` as comma-separated text with a header, replacing any earlier copy.

    ``single_file`` coalesces to one part file, for small BI tables that a desktop tool
    imports; large tables keep their partitioning so the write stays parallel. ``compressed``
    text takes about a fifth of the disk, for tables with a row per deal.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", True).option("escape", '"')
    if compressed:
        writer = writer.option("compression", "gzip")
    writer = writer.option("ignoreLeadingWhiteSpace", False)  # white space is part of a name
    writer.option("ignoreTrailingWhiteSpace", False).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a comma-separated output written by :func:`write_csv_table`.

    With ``schema`` (a ``StructType`` or DDL string) columns are bound by header name and
    typed as declared; without it Spark infers the types from the text, as a desktop
    tool would. Quoted fields may span lines.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return typed(reader.csv(path), declared)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def table_is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_optional_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet output if a complete one exists at ``path``, else ``None``."""
    if not table_is_complete(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
