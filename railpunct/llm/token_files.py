"""Tokenised documents as binary files of packed ids, in ascending document order.

A file row is a run of whole documents: their ids and lengths, and all their
token ids packed with Simple-8b. Parquet carries the rows, so files are written
and committed by Spark in any store it knows, and readers can skip the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpunct.llm import simple8b
from railpunct.llm.token_ids import encoded_rows, text_encoder, tokenizer_file
from railpunct.session import scratch_folder

END_ID = 2
RUN_IDS = 1 << 18
"""Ids after which a run of documents is closed."""
FILE_SCHEMA = "part int, run int, n_ids long, doc_ids array<long>, lengths array<int>, packed binary"


def _packed_runs(path: str, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run = TaskContext.get().partitionId(), 0
        encode, end = text_encoder(path, drops_space=True), np.array([end_id], "<u4").tobytes()
        doc_ids, texts, size = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = {"part": part, "run": run, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in texts], "packed": simple8b.encode(ids)}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            for doc_id, ids in encoded_rows(batch, encode):
                texts.append(ids + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= RUN_IDS:
                    yield close()
                    doc_ids, texts, size, run = [], [], 0, run + 1
        if texts:
            yield close()

    return pack


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    A null text counts as empty and a null ``doc_id`` comes first; rows with
    equal ids are ordered by text. Other columns are ignored.
    """
    (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_packed_runs(tokenizer, end_id), FILE_SCHEMA)
        .write.option("compression", "zstd").parquet(folder)
    )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = simple8b.decode(row["packed"]).astype("<u4")
            ends = np.cumsum(row["lengths"], dtype=np.int64)
            starts = ends - row["lengths"]
            parts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(row["lengths"], pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` per document; ``start`` counts the ids of all documents before it."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids")).select("part", F.coalesce(F.sum("ids").over(ahead), F.lit(0)).alias("before_part"))
    ahead = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = files.select("part", "run", F.coalesce(F.sum("n_ids").over(ahead), F.lit(0)).alias("before_run"))
    starts = runs.join(parts, "part").select("part", "run", (F.col("before_part") + F.col("before_run")).alias("before"))
    return (
        files.join(starts, ["part", "run"])
        .select("before", "doc_ids", "lengths", "packed")
        .mapInArrow(_unpacked, "doc_id long, start long, n_tokens long, ids binary")
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(x.as_buffer()) for x in batch.column("ids")]
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place, length and checksum."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, folder).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
