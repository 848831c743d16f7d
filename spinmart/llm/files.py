"""Executor-side file I/O for formats that Spark's readers and writers do not support."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def _get_fs_and_path(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path (unescaped, possibly ``s3a://``) to a PyArrow filesystem and path."""
    uri = (
        f"file:{hadoop_path}"
        if hadoop_path.startswith("/")
        else hadoop_path.replace("s3a://", "s3://", 1)
    )
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def open_random_access(hadoop_path: str) -> pa.NativeFile:
    """Open a file for random access. On an object store, each read is a range request."""
    fs, path = _get_fs_and_path(hadoop_path)
    return fs.open_input_file(path)


def create(hadoop_path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    fs, path = _get_fs_and_path(hadoop_path)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)
