"""Folder utilities for the shared file system, using the session's Hadoop configuration."""

import tempfile
import uuid

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the one named in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may leave it unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="groupmix-"))
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/groupmix/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder for intermediate data. It is deleted when the application exits."""
    folder = generate_folder_path(spark, "scratch")
    file_system, path = _open(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return its fully qualified URI, valid on any node."""
    file_system, path = _open(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _open(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _open(spark, file)
    file_system.create(path, False).close()


def concatenate_files(spark: SparkSession, part_files: list[str], file: str) -> None:
    """Concatenate ``part_files`` into ``file`` atomically, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop
    file_system, target_path = _open(spark, file)
    temp_path = hadoop.fs.Path(target_path.getParent(), f".{uuid.uuid4().hex}.draft")
    output = file_system.create(temp_path, False)
    try:
        for part_file in part_files:
            part_fs, path = _open(spark, part_file)
            source = part_fs.open(path)
            try:
                hadoop.io.IOUtils.copyBytes(source, output, _COPY_BUFFER_BYTES)
            finally:
                source.close()
    finally:
        output.close()
    rename_enum = hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = hadoop.fs.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(temp_path, target_path, options)


def _open(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
