"""Tables written to shared storage, and which of them are complete."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from arrmotion.session import ensure_checkpoint_dir

#: written layers are read a few times at most, so small files matter more than fast ones
COMPRESSION = "zstd"


def _path(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    marker, files = _path(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def committed_numbers(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers ``n`` of the finished writes ``root/name=n``, ascending; none if ``root`` does not exist."""
    folder, files = _path(spark, root)
    if not files.exists(folder):
        return []
    found = [status.getPath().getName() for status in files.listStatus(folder)]
    numbers = sorted(int(f.split("=")[1]) for f in found if f.startswith(f"{name}="))
    return [n for n in numbers if committed(spark, f"{root}/{name}={n}")]


def state_of(spark: SparkSession, *paths: str) -> str:
    """A name for the present content of stored tables: it changes when a file is added, removed or written again."""
    seen = []
    for path in paths:
        target, files = _path(spark, path)
        found = files.listFiles(target, True)
        while found.hasNext():
            file = found.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def written_once(df: DataFrame, path: str) -> DataFrame:
    """Write a table to ``path`` unless a finished write of it is there, and read it back."""
    if not committed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder in the shared checkpoint folder and read it back.

    This cuts the lineage. The files stay, as Spark's own checkpoints do, until the folder is cleared.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
