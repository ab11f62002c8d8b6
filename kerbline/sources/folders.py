"""Path utilities for Hadoop-compatible file systems, and checkpointing of intermediate results."""

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# Matches everything a completed or interrupted Spark write leaves in a table directory.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return posixpath.join(str(base_path), *parts)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    return any(status.isDirectory() for status in _glob_statuses(spark, path))


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker, meaning that its write completed."""
    return bool(glob_paths(spark, join_path(table_path, "_SUCCESS")))


def contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether the path does not exist or is a directory with only Spark part files, partitions and markers."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return True

    def count_matches(pattern: str) -> int:
        return len(
            file_system.globStatus(
                resolve_hadoop_path(spark, join_path(escape_glob(path), pattern))[1]
            )
            or ()
        )

    return file_system.getFileStatus(hadoop_path).isDirectory() and count_matches(
        "*"
    ) == count_matches(_SPARK_OUTPUT_GLOB)


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files and directories that match a glob pattern."""
    file_system, _ = resolve_hadoop_path(spark, pattern)
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in _glob_statuses(spark, pattern)
    )


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to a target path, which must not already exist."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kerbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new unique path under the checkpoint directory."""
    return (
        str(out_dir)
        if out_dir
        else join_path(get_checkpoint_dir(spark), f"kerbline-{uuid.uuid4().hex}")
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def settle_measured(rows: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and return it with the values of the SQL aggregates, computed in the same pass."""
    observation = Observation()
    metric_exprs = {
        f"figure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    checkpointed_df = checkpoint_rows(
        rows.observe(
            observation,
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in metric_exprs.items()
            ),
        )
    )
    metrics = observation.get
    return checkpointed_df, [metrics[name] for name in metric_exprs]


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path or URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob_statuses(spark: SparkSession, pattern: str) -> list:
    file_system, path = resolve_hadoop_path(spark, pattern)
    return list(file_system.globStatus(path) or ())
