"""Binary files in the session's shared folder, written and read by tasks."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import numpy as np
import pyarrow.fs as pafs


def _resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    if "://" in uri or uri.startswith("file:"):
        return pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))
    return pafs.LocalFileSystem(), uri


def write_file(folder: str, name: str, *parts: bytes) -> str:
    """Write the parts as one new file and return its address.

    The name gets a random ending: each attempt of a task has a file of its
    own, and readers open only those that finished tasks reported.
    """
    uri = f"{folder}/{name}-{uuid.uuid4().hex[:8]}"
    fs, path = _resolve(uri)
    fs.create_dir(os.path.dirname(path), recursive=True)
    with fs.open_output_stream(path) as out:
        for part in parts:
            out.write(part)
    return uri


def read_file(uri: str) -> bytes:
    fs, path = _resolve(uri)
    with fs.open_input_stream(path) as f:
        return f.read()


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The file as a read-only memory-mapped array.

    A file in remote storage is first copied to the worker's temporary folder;
    the copy has no name left once it is mapped, so it goes with the worker.
    """
    fs, path = _resolve(uri)
    if fs.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, fs.open_input_stream(path) as f:
        shutil.copyfileobj(f, copy, 1 << 24)
        copy.flush()
        return np.memmap(copy, dtype, "r")
