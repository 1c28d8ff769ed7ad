"""Binary files that tasks write to the shared folder, and reads of parts of them."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI (local, HDFS, S3 and others that Arrow knows) or a path."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_file(folder: str, suffix: str, content: bytes) -> str:
    """Write one file under a name of its own and return the name.

    A task that is repeated writes other files. Readers take only files named in a committed table, so
    what a lost or repeated task left behind is never read.
    """
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(content)
    return name


def read_file(folder: str, name: str) -> bytes:
    """Content of one file that ``write_file`` wrote."""
    system, path = open_folder(folder)
    with system.open_input_stream(f"{path}/{name}", compression=None) as file:
        return file.read()
