"""The files behind a table: their state, and whether each holds the declared columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_CHECKED: set[tuple] = set()


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of the data files at ``path`` (a file, folder or glob).

    Works on every file system that Spark can read.  Names that start with ``_`` or ``.`` are not data.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())

    def below(statuses) -> Iterator[tuple[str, int, int]]:
        for status in statuses or ():
            at = status.getPath()
            if at.getName()[0] in "_.":
                continue
            if status.isDirectory():
                yield from below(fs.listStatus(at))
            else:
                yield at.toString(), status.getLen(), status.getModificationTime()

    return sorted(below(fs.globStatus(pattern)))


def require_columns(spark: SparkSession, path: str, columns: Iterable[str]) -> None:
    """Raise unless every Parquet file at ``path`` holds all ``columns``.

    Spark fills a declared column that a file lacks with nulls, which later filters would drop
    silently.  Only footers are read, several at a time, and each file once per process.
    """
    columns = tuple(columns)
    files = [f for f in data_files(spark, path) if (*f, columns) not in _CHECKED]
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def missing(file: tuple[str, int, int]) -> list[str]:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
            jvm.org.apache.hadoop.fs.Path(file[0]), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            schema = reader.getFileMetaData().getSchema()
            return [c for c in columns if not schema.containsField(c)]
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        for file, lacks in zip(files, pool.map(missing, files)):
            if lacks:
                raise ValueError(f"{file[0]} lacks the columns {', '.join(lacks)}")
    _CHECKED.update((*f, columns) for f in files)
