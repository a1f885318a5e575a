"""File operations that DataFrame writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the names of a directory's immediate children, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        return (
            [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return [
            entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []
        ]

    def stamp(self, path: str) -> str:
        """Hash the path, size and modification time of every file at or under ``path`` for change detection."""
        (fs, hadoop_path), file_metadata = self._locate(path), []
        pending = [hadoop_path]
        while pending:
            for entry in fs.listStatus(pending.pop()):
                if entry.isDirectory():
                    pending.append(entry.getPath())
                else:
                    file_metadata.append(
                        (
                            entry.getPath().toString(),
                            entry.getLen(),
                            entry.getModificationTime(),
                        )
                    )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    @contextmanager
    def draft_folder(self, path: str) -> Iterator[str]:
        """Yield a unique staging directory path next to ``path`` for output that will be renamed into place.

        The directory is deleted on success. On error it is kept so that the write can be recovered from it.
        """
        staging_dir = f"{path}.staging/{uuid.uuid4().hex}"
        yield staging_dir
        fs, hadoop_path = self._locate(staging_dir)
        fs.delete(hadoop_path, True)

    def move_folder(self, source: str, target: str) -> None:
        """Rename a directory. The target must not already exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise OSError(f"cannot rename {source} to {target}")

    def move_over(self, source: str, target: str) -> None:
        """Rename a file, overwriting the target. The rename is atomic if the file system supports it."""
        fs, target_path = self._locate(target)
        if not fs.exists(parent_dir := target_path.getParent()):
            fs.mkdirs(parent_dir)
        can_rename_directly = fs.getUri().getScheme() == "file" or not fs.exists(
            target_path
        )
        if can_rename_directly and fs.rename(self._path(source), target_path):
            return
        rename_options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._configuration
        )
        context.rename(self._path(source), target_path, rename_options)

    def write_note(self, path: str, text: str = "") -> None:
        """Overwrite a small text file via a temporary file so that readers never see a partial write."""
        fs, temp_path = self._locate(f"{path}.draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.move_over(f"{path}.draft", path)

    def read_note(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it doesn't exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
