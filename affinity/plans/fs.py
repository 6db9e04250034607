"""Small file-system helpers over Hadoop's FileSystem API.

Paths may be local, HDFS or object-store URIs; the session's Hadoop
configuration decides.  Only metadata files (version manifests and markers)
go through here; table data is always written by Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` atomically: write a hidden file, then rename it into place."""
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), "_tmp." + hpath.getName())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not publish {path}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file, or a folder with all in it."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def state(spark: SparkSession, path: str) -> str:
    """Bytes, number of files and time of change of a file or folder, to tell whether it was rewritten."""
    fs, hpath = _fs_and_path(spark, path)
    content = fs.getContentSummary(hpath)
    return f"{content.getLength()}:{content.getFileCount()}:{fs.getFileStatus(hpath).getModificationTime()}"


def fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """(path, modification time, length) of ``path``, or None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    return (str(status.getPath()), int(status.getModificationTime()), int(status.getLen()))
