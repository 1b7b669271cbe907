"""File operations on any storage that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Store:
    """The file system that holds a folder; paths are full paths on it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path(folder).getFileSystem(conf)

    def _path(self, path: str):
        return self.jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Names of what lies directly in a folder; none where there is no folder."""
        return [s.getPath().getName() for s in self.fs.listStatus(self._path(folder))] if self.exists(folder) else []

    def data_files(self, folder: str) -> list[str]:
        """Data files below a folder, relative to it."""
        if not self.exists(folder):
            return []
        found, files = [], self.fs.listFiles(self._path(folder), True)
        base = self.fs.makeQualified(self._path(folder)).toString().rstrip("/") + "/"
        while files.hasNext():
            file = files.next().getPath().toString().removeprefix(base)
            if not any(part[0] in "._" for part in file.split("/")):
                found.append(file)
        return found

    def read(self, path: str) -> str:
        stream = self.fs.open(self._path(path))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Write a file that appears under its name only when it is complete."""
        started = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = self.fs.create(started, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self.fs.rename(started, self._path(path)):
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Move a file, or find that this has been done."""
        if self.exists(source):
            self.fs.mkdirs(self._path(target).getParent())
            if self.fs.rename(self._path(source), self._path(target)):
                return
        if not self.exists(target):
            raise FileNotFoundError(f"neither {source} nor {target} exists")

    def delete(self, folder: str) -> None:
        self.fs.delete(self._path(folder), True)
