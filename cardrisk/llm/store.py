"""Reading and writing files of our own formats from Python tasks, on any store that Arrow reaches."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a plain path or a URI, with one or three slashes after ``file:``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_file(folder: str, suffix: str, parts: list[bytes]) -> str:
    """Write a new file under a name that no other task or attempt uses, and return its URI."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return f"{folder}/{name}"


def read_range(uri: str, offset: int, size: int) -> bytes:
    """``size`` bytes from ``offset``; a negative offset counts from the end."""
    store, path = open_store(uri)
    with store.open_input_file(path) as f:
        f.seek(offset if offset >= 0 else f.size() + offset)
        return f.read(size)
