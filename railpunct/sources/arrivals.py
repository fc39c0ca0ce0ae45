"""Exports that arrive as a table of file contents rather than as files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.session import materialize, scratch_folder
from railpunct.sources.feeds import FEEDS, Feed
from railpunct.sources.loader import load_files, load_outcomes
from railpunct.sources.snapshots import snapshot_manifest
from railpunct.stores import open_store


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row of ``path, content`` as a file in UTF-8 under ``folder``; returns path and size.

    ``path`` is ``<dataset>/<file name>``. A null content gives an empty file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                store.create_dir(f"{root}/{path}".rpartition("/")[0])
                with store.open_output_stream(f"{root}/{path}", compression=None) as out:
                    out.write(content or b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([len(c or b"") for c in batch.column("content").to_pylist()], pa.int64())],
                ["path", "size_bytes"])

    contents = files.select("path", F.col("content").cast("binary").alias("content"))
    return materialize(contents.mapInArrow(write, "path string, size_bytes long"))


def load_arrivals(spark: SparkSession, files: DataFrame, warehouse: str, feeds: tuple[Feed, ...] = FEEDS,
                  load_id: str | None = None) -> DataFrame:
    """Load exports given as rows of ``path, content`` by the rules of the snapshot loader.

    Returns one row per file: dataset, file_name, status (``loaded``,
    ``skipped_known_file`` or ``rejected``), rows_in_file and rows_inserted. A
    rejected file changes no raw table and has no log row; all others end up
    loaded. Give the ``load_id`` of a stopped run to finish it.
    """
    folder = scratch_folder(spark, "arrivals")
    land_files(files, folder)
    run_log, failures = load_files(spark, materialize(snapshot_manifest(spark, folder)), warehouse, feeds, load_id)
    return load_outcomes(spark, run_log, failures)
