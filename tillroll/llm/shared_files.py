"""Binary files that tasks write and read in the cluster's shared store."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from tillroll.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a new folder in the shared folder of the session."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The store that an address names, and the path inside it; without a scheme, the local one."""
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    if "://" in address:
        return fs.FileSystem.from_uri(address)
    return fs.LocalFileSystem(), address


def write_file(folder: str, name: str, chunks) -> str:
    """Write one file under a name that no other attempt of the task uses; returns its address."""
    store, path = file_system(folder)
    store.create_dir(path, recursive=True)
    own = f"{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{path}/{own}") as out:
        for chunk in chunks:
            out.write(chunk)
    return f"{folder}/{own}"
