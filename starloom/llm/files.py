"""Files of one's own format in the folder that all executors share.

Spark commits tables, not arbitrary files.  A task here writes its file under a
name that no other attempt uses and reports it in a manifest row; the manifest
is a table that Spark commits.  Readers open only files in the manifest, so
what a lost or repeated attempt left behind is never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def create(folder: str, suffix: str):
    """Open a new file in ``folder``; return its address and a binary stream."""
    address = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(address)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return address, store.open_output_stream(path, compression=None)


def open_input(address: str):
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)


def one_file_a_task(manifest: DataFrame) -> DataFrame:
    """Spread a manifest so that every file is read by a task of its own."""
    return manifest.repartition(max(1, manifest.count()))
