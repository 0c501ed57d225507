"""File and folder utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession

_OWNER_MARKER_PREFIX = "_written_by_"


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.isFile(path)


def ensure_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    filesystem, path = _resolve_path(spark, location)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def list_entries(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names directly under a folder, or an empty list if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))


def list_partition_values(spark: SparkSession, location: str, column: str) -> list[str]:
    """Return the raw values of the ``column=value`` folders directly under ``location``."""
    prefix = f"{column}="
    return [
        name[len(prefix) :]
        for name in list_entries(spark, location)
        if name.startswith(prefix)
    ]


def find_folders_containing(spark: SparkSession, location: str, name: str) -> list[str]:
    """Return the direct subfolders of ``location`` that contain ``name``, using a single glob."""
    escaped = "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in location)
    filesystem, pattern = _resolve_path(spark, f"{escaped}/*/{name}")
    return [
        entry.getPath().getParent().getName()
        for entry in filesystem.globStatus(pattern) or ()
    ]


def count_rows_per_file(spark: SparkSession, location: str) -> list[int]:
    """Read each Parquet file's row count from its footer. Sequential, so intended for few files."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    counts = []
    for name in list_entries(spark, location):
        if not name.startswith(("_", ".")):
            _, path = _resolve_path(spark, f"{location}/{name}")
            input_file = parquet.util.HadoopInputFile.fromPath(
                path, spark._jsc.hadoopConfiguration()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                counts.append(reader.getRecordCount())
    return counts


def claim_folder(spark: SparkSession, location: str, owner: str) -> str:
    """Mark a folder as owned by ``owner``, raising if it contains another writer's files.

    Writers track their files differently and could hide or overwrite each other's output.
    """
    entries = list_entries(spark, location)
    if entries and _OWNER_MARKER_PREFIX + owner not in entries:
        other_owners = [
            name.removeprefix(_OWNER_MARKER_PREFIX)
            for name in entries
            if _OWNER_MARKER_PREFIX in name
        ]
        current_owner = other_owners[0] if other_owners else "something else"
        raise FileExistsError(
            f"{location} was written by {current_owner}; give {owner} its own folder"
        )
    ensure_folder(spark, f"{location}/{_OWNER_MARKER_PREFIX}{owner}")
    return location
