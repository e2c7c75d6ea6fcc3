"""Files written by Spark tasks and published together.

Tasks write into a staging folder of one run, each attempt under names of its own, and a
file gets its staged name only when it is complete.  Publishing then moves the chosen
files to their final names.  A new target appears by a single rename, so a run that fails
or is killed leaves no target at all; files of an existing target are replaced one by one.
Paths may be local or URIs that Arrow can write to (``file://``, ``hdfs://``, ``s3://`` ...).
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.session import ship_package


def staging_folder(target: str) -> str:
    """A fresh folder beside ``target``, on the same file system."""
    return f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"


def staged_name(path: Column) -> Column:
    """The name under which a file made from ``path`` is staged, spread over 256 folders."""
    digest = F.sha2(path, 256)
    return F.concat(F.substring(digest, 1, 2), F.lit("/"), digest)


class StagedFiles:
    """Writes the files of one task attempt into a staging folder."""

    def __init__(self, folder: str):
        from pyarrow.fs import FileSystem

        self.store, self.root = FileSystem.from_uri(folder)
        self.attempt = uuid.uuid4().hex
        self.store.create_dir(f"{self.root}/attempts")
        self.folders: set[str] = set()

    def put(self, name: str, content: bytes) -> None:
        """Write one file; a second attempt replaces the first one's copy."""
        part = f"{self.root}/attempts/{self.attempt}"
        with self.store.open_output_stream(part) as out:
            out.write(content)
        self.move(part, f"{self.root}/{name}")

    def move(self, source: str, target: str) -> None:
        folder = posixpath.dirname(target)
        if folder not in self.folders:
            self.store.create_dir(folder)
            self.folders.add(folder)
        self.store.move(source, target)


def put_all(folder: str) -> Callable:
    """A function for mapInArrow that stages the columns (name, content) and returns the names."""

    def run(batches):
        files = StagedFiles(folder)
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                files.put(name.as_py(), content.as_py() or b"")
            yield batch.select(["name"])

    return run


def publish(chosen: DataFrame, folder: str, target: str) -> int:
    """Move staged files (name) to their places under ``target`` (dst); returns their number.

    Each task moves its own files.  A repeated task finds them moved already.  The
    staging folder, with whatever was not chosen, is removed at the end.
    """
    from pyarrow.fs import FileSystem, FileType

    ship_package(chosen.sparkSession)
    store, place = FileSystem.from_uri(target.rstrip("/"))
    root = FileSystem.from_uri(folder)[1]
    is_new = store.get_file_info(place).type == FileType.NotFound
    base = f"{root}/published" if is_new else place

    def run(batches):
        files = StagedFiles(folder)
        for batch in batches:
            for name, dst in zip(batch.column("name").to_pylist(), batch.column("dst").to_pylist()):
                try:
                    files.move(f"{files.root}/{name}", f"{base}/{dst}")
                except FileNotFoundError:
                    if files.store.get_file_info(f"{base}/{dst}").type == FileType.NotFound:
                        raise
            yield batch.select(["dst"])

    moved = chosen.select("name", "dst").mapInArrow(run, "dst string").count()
    if is_new:
        store.create_dir(base)
        store.create_dir(posixpath.dirname(place))
        store.move(base, place)
    remove_staging(folder)
    return moved


def remove_staging(folder: str) -> None:
    """Remove a folder that :func:`staging_folder` named in this run, if anything was written."""
    from pyarrow.fs import FileSystem, FileType

    store, root = FileSystem.from_uri(folder)
    if store.get_file_info(root).type == FileType.Directory:
        store.delete_dir(root)
