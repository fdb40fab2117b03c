"""What an output was made from, so that jobs skip current outputs and rebuild stale ones.

Each version ``v=N`` of a table or model can have a note ``from-N`` beside it: a
digest of the input files (path, size, time of change) and of the settings.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from loanscope import __version__
from loanscope.sources.sinks import versions


def digest_of(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """A digest of all files under ``paths``, the settings and the library's version."""
    found = [__version__, repr(settings)]
    for path in paths:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
        own = []
        while files.hasNext():
            file = files.next()
            own.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
        found += sorted(own)
    return hashlib.sha256("\n".join(found).encode()).hexdigest()


def note_source(spark: SparkSession, written: str, digest: str) -> None:
    """Note beside the version folder ``written`` what it was made from."""
    folder, _, number = written.rpartition("/v=")
    spark.createDataFrame([(digest,)], "value string").coalesce(1).write.text(f"{folder}/from-{number}")


def source_of(spark: SparkSession, path: str) -> str | None:
    """The digest noted for the latest version at ``path``, if there is one."""
    found = versions(spark, path)
    if not found:
        return None
    note = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/from-{found[-1]}/_SUCCESS")
    if not note.getFileSystem(spark._jsc.hadoopConfiguration()).exists(note):
        return None
    return spark.read.text(f"{path.rstrip('/')}/from-{found[-1]}").first()["value"]


def current(spark: SparkSession, path: str, digest: str) -> bool:
    """Whether the latest version at ``path`` exists and no note says that it was made from something else."""
    return bool(versions(spark, path)) and source_of(spark, path) in (None, digest)
