"""Output directories that tasks write to directly, with a manifest to make retries safe.

Each task attempt writes files under unique names and returns those names as rows. Spark commits the output of only one
attempt per task, so the manifest lists each record exactly once. Unlisted files are orphans from uncommitted attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrille.files import locate, qualify_path


class ManifestFolder:
    """A manifest-tracked directory on storage shared by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = qualify_path(spark, path)

    @contextmanager
    def create(
        self, file_index: int, suffix: str
    ) -> Iterator[tuple[str, pa.NativeFile]]:
        """Open a new output file from within a task. File names sort by partition id, then by ``file_index``."""
        file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}{suffix}"
        file_system, root = locate(self.uri)
        file_system.create_dir(root)
        with file_system.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            yield file_name, stream

    def open(self, file_name: str) -> pa.NativeFile:
        file_system, root = locate(self.uri)
        return file_system.open_input_file(f"{root}/{file_name}")

    def commit(self, files_df: DataFrame) -> None:
        """Run the write tasks and save their output rows as the manifest. Fails if a manifest already exists."""
        files_df.write.parquet(f"{self.uri}/manifest")

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.uri}/manifest")

    @staticmethod
    def file_per_task(manifest_df: DataFrame) -> DataFrame:
        """Repartition to one manifest row per partition. AQE would size partitions by row bytes, not by file size."""
        numbered_df = manifest_df.withColumn(
            "number", F.row_number().over(Window.orderBy("file")) - 1
        )
        return numbered_df.repartitionById(max(manifest_df.count(), 1), "number")
