"""Small file-system helpers over the Hadoop FileSystem API.

They work on any path Spark can write to (local, HDFS, object stores) and are used only
for table bookkeeping: commit markers, folder listings and a few bytes of state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern."""
    fs, p = _fs_path(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path`` holding ``text`` (written aside, then renamed).

    Files are written once; an existing file is never replaced.
    """
    import uuid

    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (such as ``_SUCCESS``)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder. Callers pass only folders they created in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The finished attempt of a write-once folder: ``folder/attempt=<id>`` with ``_SUCCESS``.

    Each try of a commit writes into a fresh attempt folder; an attempt that died half-way
    has no marker and is ignored (and left in place).
    """
    for name in list_dirs(spark, folder):
        if name.startswith("attempt=") and committed(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def new_attempt(folder: str) -> str:
    """A fresh attempt folder for one try of writing ``folder``."""
    import uuid

    return f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"


def committed_folders(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """``{n: finished attempt}`` for the write-once folders ``root/<prefix>=n``."""
    out = {}
    for name in list_dirs(spark, root):
        if name.startswith(prefix + "="):
            attempt = committed_attempt(spark, f"{root}/{name}")
            if attempt is not None:
                out[int(name.split("=", 1)[1])] = attempt
    return out
