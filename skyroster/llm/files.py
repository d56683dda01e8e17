"""Files that tasks write to and read from storage shared by the whole cluster."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs


def create(folder: str, prefix: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file of unique name in ``folder`` (a path or URI), open for writing, and its path.

    A task that runs twice writes two files; a job's manifest names those that count.
    """
    path = f"{folder.rstrip('/')}/{prefix}-{uuid.uuid4().hex}{suffix}"
    store, place = _at(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(place, compression=None)


def open_to_read(path: str) -> pa.NativeFile:
    store, place = _at(path)
    return store.open_input_file(place)


def _at(path: str) -> tuple[pafs.FileSystem, str]:
    # Hadoop writes local URIs with one slash, which Arrow does not take.
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)
