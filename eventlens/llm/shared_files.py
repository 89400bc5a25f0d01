"""Files that tasks write to and read from the folder all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from eventlens.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a folder of its own for one run, below the cluster's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``address`` (a local path or any URI that Arrow opens) and the path in it."""
    if address.startswith("/"):
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(address)


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """A stream whose file appears as ``name`` once it is whole.

    Each attempt at a task writes a file of its own first, so a lost or repeated
    task never leaves half a file under the final name.
    """
    files, base = open_folder(folder)
    files.create_dir(base, recursive=True)
    own = f"{base}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        yield out
    files.move(own, f"{base}/{name}")


def open_file(folder: str, name: str):
    """A seekable stream of a file written by :func:`new_file`."""
    files, base = open_folder(folder)
    return files.open_input_file(f"{base}/{name}")
