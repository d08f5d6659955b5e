"""Write page files into a landing folder, one file per row, from the executors.

``df.write.json`` cannot name its files, but a landing folder needs exact names
(``year=YYYY/<stem>_<start>_<end>_<page>.json``) so that a rerun replaces the
same file instead of adding a copy.  This Python data source writes each row's
``body`` to ``<path>/<file_path>``: first to a hidden temporary name, then
moved into place, so a reader never sees half a page and a retried task
simply rewrites the same names.  The file system comes from the path's scheme
(local, HDFS, S3, GCS), via Arrow.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT_NAME = "shelfspark_landing"


@dataclass
class FilesWritten(WriterCommitMessage):
    files: int


def _filesystem(path: str):
    import pyarrow.fs as pafs

    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


class LandingWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator) -> FilesWritten:
        fs, base = _filesystem(self.path)
        made = set()
        n = 0
        for row in iterator:
            target = posixpath.join(base, row["file_path"])
            folder = posixpath.dirname(target)
            if folder not in made:
                fs.create_dir(folder, recursive=True)
                made.add(folder)
            tmp = posixpath.join(folder, f".{posixpath.basename(target)}.{uuid.uuid4().hex}.tmp")
            with fs.open_output_stream(tmp) as out:
                out.write(row["body"].encode("utf-8"))
            fs.move(tmp, target)
            n += 1
        return FilesWritten(n)


class LandingFolder(DataSource):
    """``file_path``/``body`` rows written as files under the ``path`` option."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return "file_path string, body string"

    def writer(self, schema, overwrite: bool) -> LandingWriter:
        return LandingWriter(self.options["path"])


def write_landing_files(spark: SparkSession, files: DataFrame, folder: str) -> None:
    """Write each ``(file_path, body)`` row as a file under ``folder``, replacing same names.

    The writer classes are shipped to the Python workers by value, so the
    workers need Arrow but not this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LandingFolder)
    files.select("file_path", "body").write.format(FORMAT_NAME).mode("append").save(folder)
