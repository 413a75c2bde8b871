"""Binary files that tasks write to and read from a folder the whole cluster shares."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file with a name of its own, so that a repeated task never touches the file of the first attempt."""
    system, inside = _located(folder)
    system.create_dir(inside, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{inside}/{name}", compression=None)


def create_beside(path: str, suffix: str) -> pa.NativeFile:
    system, inside = _located(path)
    return system.open_output_stream(inside + suffix, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """An existing file, for reading from any place in it."""
    system, inside = _located(path)
    return system.open_input_file(inside)
