"""Helpers for small metadata files and directory listings on any Hadoop-compatible file system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_scala_seq(spark: SparkSession, java_array):
    return spark._jvm.scala.Predef.genericWrapArray(java_array).toSeq()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM to fetch them in a single Py4J call.
    joined_paths = _to_scala_seq(spark, paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including the zero-byte files it skips.

    The file list stays in the JVM, where the scan already holds it.
    """
    spark = scan_df.sparkSession
    paths = _to_scala_seq(spark, scan_df._jdf.inputFiles())
    java_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def file_name_from_uri(path: Column | str) -> Column:
    """Extract the URL-decoded file name from a Spark file URI."""
    return url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))


def has_suffix(spark: SparkSession, path: str, suffix: str | tuple[str, ...]) -> bool:
    """Return whether the path, or the first data file in that directory, ends with any given suffix."""
    if path.endswith(suffix) or not exists(spark, path):
        return path.endswith(suffix)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    listing = fs.listFiles(hadoop_path, False)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name.endswith(suffix)
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A directory that this object creates and owns, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
