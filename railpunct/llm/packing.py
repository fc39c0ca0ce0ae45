"""Best-fit packing of tokenised documents into training sequences.

Pieces are packed by length alone, so the plan is made from the number of
pieces of each length: pieces above a third of the capacity are matched in
pairs first, smaller ones then fill the tightest gaps, longest first. The plan
is bounded by the capacity, whatever the corpus; each piece finds its place in
it by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpunct.llm.token_ids import encoded_rows, text_encoder, tokenizer_file
from railpunct.session import materialize

CAPACITY = 2048
END_ID = 0
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of pieces of one length and where they go, as rows of PLAN_SCHEMA.

    Pieces ``first_rank`` to ``end_rank`` (exclusive) of ``length`` fill
    sequences from ``first_sequence`` on, ``per_sequence`` in each, from
    ``first_offset`` on.
    """
    left, placed, plan = dict(counts), defaultdict(int), []
    gaps: list[int] = []
    bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, count)
    opened = 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not bins[gap]:
                insort(gaps, gap)
            bins[gap].append((first, count))

    def put(size: int, sequences: int, each: int, first: int, gap: int) -> None:
        rank, pieces = placed[size], sequences * each
        plan.append((size, rank, rank + pieces, each, first, capacity - gap))
        placed[size] += pieces
        left[size] -= pieces

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for size in large:
        while left[size]:
            partner = next((x for x in large if x <= min(size, capacity - size) and left[x] > (x == size)), None)
            pairs = left[size] if partner is None else left[size] // 2 if partner == size else min(left[size], left[partner])
            put(size, pairs, 1, opened, capacity)
            if partner is not None:
                put(partner, pairs, 1, opened, capacity - size)
            leave(capacity - size - (partner or 0), opened, pairs)
            opened += pairs
    for size in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(gaps, size)
            if at < len(gaps):
                gap = gaps[at]
                first, count = bins[gap].pop()
                if not bins[gap]:
                    gaps.pop(at)
            else:
                gap, first, count = capacity, opened, -(-left[size] // (capacity // size))
                opened += count
            each = min(gap // size, left[size])
            used = min(count, left[size] // each)
            put(size, used, each, first, gap)
            leave(gap - each * size, first, used)
            leave(gap, first + used, count - used)
    return plan


def _pieces(path: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(path, drops_space=False), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in encoded_rows(batch, encode):
                ids += end
                n = len(ids) // 4
                start, stop = 0, n % capacity or capacity
                for piece in range(-(-n // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + capacity
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    return cut


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document.

    A document is its token ids and ``end_id``; a null text counts as empty.
    Only documents longer than ``capacity`` are cut: the first piece takes what
    full pieces leave over. Sequences have no gaps before their end. Rows that
    repeat a ``doc_id`` are packed each; other columns are ignored.
    """
    spark = documents.sparkSession
    pieces = materialize(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pieces(tokenizer, capacity, end_id), PIECE_SCHEMA)
    )
    # A common length is spread over buckets: ranks count within one, then add the buckets before it.
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024)))
    sizes = materialize(pieces.groupBy("length", "bucket").agg(F.count("*").alias("pieces")))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("bucket")) - F.col("pieces")
    ranked = pieces.join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"]).withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1
    )
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}  # a row per length
    plan = spark.createDataFrame(packing_plan(counts, capacity), PLAN_SCHEMA)
    nth = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length").where("rank >= first_rank and rank < end_rank")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
