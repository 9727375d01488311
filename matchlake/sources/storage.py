"""File system operations that Spark's readers and writers do not provide, for any Hadoop URI."""

from contextlib import closing

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_empty(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory is missing or empty."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    return not (fs.exists(hadoop_path) and fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version identifier built from the file's modification time and size."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename a file or directory. ``target_path`` must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, source_path)
    if not fs.rename(hadoop_path, get_filesystem_and_path(spark, target_path)[1]):
        raise OSError(f"could not rename {source_path} to {target_path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob(spark: SparkSession, directory: str, pattern: str) -> set[str]:
    """Return the paths matching ``pattern``, relative to ``directory``."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{directory}/{pattern}")
    depth = len(pattern.split("/"))
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return {"/".join(path.split("/")[-depth:]) for path in paths}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a file, overwriting any existing content."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_text_file``, or return an empty string if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()
