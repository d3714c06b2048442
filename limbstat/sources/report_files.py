"""Report documents as single files, each at exactly the path that its key names.

Spark writes folders of part files, so the tasks themselves write these, next to
the data they hold. A file gets its name only when it is complete."""

from __future__ import annotations

import os

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from limbstat.session import cut_lineage


def _open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (a local path or a URI) and the folder's path in it."""
    if root.startswith("file:") or "://" not in root:
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").strip("/")
    store, path = fs.FileSystem.from_uri(root)
    return store, path.rstrip("/")


def _path(folder: str, key: str) -> str:
    if {"", ".", ".."} & set(key.split("/")):
        raise ValueError(f"key leads out of its folder: {key}")
    return f"{folder}/{key}"


def write_documents(documents: DataFrame, root: str) -> DataFrame:
    """Write each ``body`` as the file ``<root>/<cache_key>`` and return the keys.

    Keys must differ. A file of that name is replaced in one step, so a retried task
    or job leaves the same files, and a reader finds a whole one or none."""
    def write(batches):
        store, folder = _open_store(root)
        for batch in batches:
            for key, body in zip(batch.column("cache_key").to_pylist(), batch.column("body").to_pylist()):
                path = _path(folder, key)
                store.create_dir(path.rsplit("/", 1)[0])
                unfinished = f"{path}.{os.urandom(6).hex()}"
                with store.open_output_stream(unfinished) as file:
                    file.write(body.encode())
                store.move(unfinished, path)
            yield batch.select(["cache_key"])

    return cut_lineage(documents.select("cache_key", "body").mapInArrow(write, "cache_key string"))


def read_documents(keys: DataFrame, root: str) -> DataFrame:
    """``cache_key`` and ``body`` of each key; the body is NULL where no such file is.

    Any other trouble with a file fails the job."""
    def read(batches):
        store, folder = _open_store(root)
        for batch in batches:
            for key in batch.column("cache_key").to_pylist():
                path = _path(folder, key)
                body = None
                if store.get_file_info(path).type != fs.FileType.NotFound:
                    with store.open_input_stream(path) as file:
                        body = file.read().decode()
                yield pa.record_batch({"cache_key": pa.array([key], pa.string()), "body": pa.array([body], pa.string())})

    return keys.select("cache_key").mapInArrow(read, "cache_key string, body string")
