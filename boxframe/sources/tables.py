"""Readers for Parquet tables in a data folder."""

from contextlib import suppress

import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from boxframe.storage import Folder, qualify_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or folder for table `name`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Scan a Parquet file or folder. A local file's schema is read from its footer, which saves a Spark job."""
    uri = qualify_path(spark, location)
    reader = spark.read
    if uri.startswith("file:") and (source := Folder(uri)).is_file():
        with source.open() as file, suppress(PySparkTypeError):
            reader = reader.schema(from_arrow_schema(pq.read_schema(file)))
    return reader.parquet(location)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a table scan to one partition per core if it has fewer.

    File bodies compress so well that a scan of a few megabytes can take minutes to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
