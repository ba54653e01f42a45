"""Small-file I/O and working directories on any Hadoop-compatible file system."""

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._handle).isDirectory()

    def size(self) -> int:
        return self._files.getFileStatus(self._handle).getLen()

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this directory that match a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)`, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Create the file atomically. Raise `FileExistsError` rather than overwrite it."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._handle, self._handle):
            raise FileExistsError(self.path)

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._handle) or []


def get_input_size_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, or 0 if there are none."""
    return sum(
        Location(frame.sparkSession, unquote(uri)).size() for uri in frame.inputFiles()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder of its own machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="planfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return `target`, or a unique path in the shared directory for a trial run without one."""
    return (
        str(target) if target else f"{shared_folder(spark)}/planfold-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_through(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use instead of `checkpoint` in loops.

    A checkpoint inherits the plan's size estimate, which every join multiplies. After ten
    iterations it has millions of digits and planning stalls. A written table has accurate size
    statistics.
    """
    spark = frame.sparkSession
    temp_dir = output_folder(spark, None)
    frame.write.parquet(temp_dir)
    return spark.read.schema(frame.schema).parquet(temp_dir)
