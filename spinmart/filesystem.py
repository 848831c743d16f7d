"""File operations missing from the DataFrame API, for any file system configured in Spark."""

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("\\*?[]{}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def resolve_path(spark: SparkSession, base_dir: str, path: str) -> str:
    """Resolve ``path`` against ``base_dir`` if it is relative."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(base_dir, path).toString()


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files in a directory and its subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a pattern matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def create_temp_dir(spark: SparkSession, path: str) -> str:
    """Create a directory that is deleted on application exit and return its qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    hadoop_path = fs.makeQualified(hadoop_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Remove a temporary directory before exit. It must have been created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.cancelDeleteOnExit(hadoop_path):
        raise ValueError(f"{path} is not one of this application's temporary folders")
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
