"""Reading the project's Parquet tables from a data folder.

Each table is one Parquet file or folder named ``<name>.parquet`` in the folder. Reads
stay lazy so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def load_as_text(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with every column cast to text, as a headed text file would load."""
    df = load(spark, data_dir, name)
    return df.select(*[df[c].cast("string").alias(c) for c in df.columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the storage that it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stream_reader(spark: SparkSession, data_dir: str, name: str, schema: str, **options):
    """A streaming reader over the table ``name``: its folder when the table is a folder
    of files, else the data folder filtered to the table's one file."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
