"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

Each document is the set of hashes of its five-word shingles under one hash
function; its sketch is the k smallest. Inverted lists of the retained values
bring documents together, the sketch of the union estimates the similarity,
and pairs that may qualify are confirmed on full sets.

Copies and passages shared by many documents do not multiply into pairs:

1. documents with equal sets are one document from here on;
2. each document is first compared only with its closest hubs, a hub being the
   smallest or largest document of a list, which joins groups of near copies in
   linear work;
3. pairs inside one component need no further look. Lists that still span a
   few components are searched in full;
4. lists that span many are common passages. Documents whose sketch consists
   largely of those are compared by their rarest shingles: two sets with a
   similarity of t share one of their first n - ceil(t n) + 1 shingles under
   any common order.

Where the first value that two documents share stands in each of them bounds
their overlap, so most pairs that cannot qualify are never formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpunct.llm.graph import connected_components
from railpunct.llm.text import shingle_sets
from railpunct.session import materialize

WIDTH = 5
SKETCH_SIZE = 32
HUBS = 2
"""Documents that each one is compared with at first; later steps find the links that are left."""
COMMON_LIST = 16
"""Components in one inverted list from which its value counts as a common passage."""
ESTIMATE_SLACK = 0.35
"""How far below the threshold the sketch estimate may lie: over 4.5 standard errors at k = 32."""
FILTER_BITS = 1 << 27
RARITY_BUCKETS = 1 << 20
"""Counters that tell rare shingles from common ones; a fixed size, whatever the corpus."""


def _signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as signed ones in the same order."""
    return (values ^ np.uint64(1 << 63)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, sketches = [], [], []
        for _, values in shingle_sets(batch.column("text"), WIDTH):
            sizes.append(len(values))
            prints.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
            sketches.append(_signed(values[:SKETCH_SIZE]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "print", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [values.tobytes() for _, values in shingle_sets(batch.column("text"), WIDTH)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _confirm(threshold_percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                at = np.searchsorted(y, x)
                shared = int(np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x))
                keep.append(100 * shared >= threshold_percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` that have one of ``ids``.

    A bitmap of hashed ids, 16 MB at most, drops nearly all other texts before
    the join moves any.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    marked = (
        ids.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
        .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = documents.join(F.broadcast(marked), (F.bitmap_bucket_number(place) == F.col("part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")
    return likely.join(ids, "doc_id", "left_semi")


def _linked(pairs: DataFrame, sketches: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs ``a, b`` whose full sets are similar enough."""
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    near = materialize(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .where(shared >= (percent / 100 - ESTIMATE_SLACK) * F.size(union))
        .select("a", "b")
    )
    wanted = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
    sets = materialize(_texts_of(documents, wanted).mapInArrow(_full_sets, "doc_id long, shingles binary"))
    full = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    return materialize(near.join(full("a"), "a").join(full("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), "a long, b long"))


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _list_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents from different components that may be similar enough.

    ``lists`` has ``value, doc_id, component, n_shingles, place``, where
    ``place`` counts a document's values from 1 in an order common to all,
    without earlier ones that others may share but that have no list here. The
    first value that two documents share leaves min(n - place) + 1 values at
    most in common, and a similarity of t asks for t / (1 + t) of both sizes.
    """
    shorter = lists.where(f"{100 + percent} * (n_shingles - place + 1) >= {2 * percent} * n_shingles").select(
        "value", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "n_shingles", "place"))
    )
    return (
        lists.join(shorter, "value")
        .where("component <> component_b and (n_shingles > n_shingles_b or n_shingles = n_shingles_b and doc_id > doc_id_b)")
        .where(f"{100 + percent} * (least(n_shingles - place, n_shingles_b - place_b) + 1) >= {percent} * (n_shingles + n_shingles_b)")
        .select(*_pair("doc_id", "doc_id_b")).distinct()
    )


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(RARITY_BUCKETS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    for batch in batches:
        for _, values in shingle_sets(batch.column("text"), WIDTH):
            np.add.at(counts, _bucket(values), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "holders"])


def _rare_pairs(documents: DataFrame, at_risk: DataFrame, percent: int) -> DataFrame:
    """Candidates among documents that consist largely of common passages, from their rarest shingles."""
    at_risk = materialize(at_risk)
    texts = materialize(_texts_of(documents, at_risk.select("doc_id")).join(at_risk, "doc_id").select("doc_id", "text", "component"))
    counted = texts.select("text").mapInArrow(_count_buckets, "bucket long, holders long").groupBy("bucket").agg(F.sum("holders").alias("holders"))
    counted = counted.toArrow()  # RARITY_BUCKETS rows at most
    holders = np.zeros(RARITY_BUCKETS, np.int64)
    holders[counted["bucket"].to_numpy()] = counted["holders"].to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(holders)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values in shingle_sets(batch.column("text"), WIDTH):
                n = len(values)
                found = shared.value[_bucket(values)]
                first = np.lexsort((values, found))[: n + (-percent * n) // 100 + 1]
                place = np.flatnonzero(found[first] > 1)  # a value that is alone in its bucket has one holder
                same = [pa.repeat(x, len(place)) for x in (batch.column("doc_id")[row], batch.column("component")[row], pa.scalar(n, pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_signed(values[first[place]])), *same, pa.array(place + 1)], ["value", "doc_id", "component", "n_shingles", "place"]
                )

    schema = "value long, doc_id long, component long, n_shingles long, place long"
    return _list_pairs(materialize(texts.mapInArrow(rarest, schema)), percent)


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when 100 |A and B| >= percent |A or B| over their
    sets of five-word shingles; ``component_id`` is the smallest ``doc_id`` that
    can be reached over links and ``kept`` marks the document that stays for
    each component. A document with fewer than five words has its whole
    sequence as one shingle. Null, empty and blank texts have no shingles, are
    linked with nothing and are kept. Rows that repeat a ``doc_id`` each get a
    row; a null ``doc_id`` gets a null component and is kept. Other columns
    are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = materialize(
        documents.mapInArrow(_sketch, "doc_id long, n_shingles long, print binary, sketch array<long>")
    )
    usable = sketched.where("doc_id is not null and n_shingles > 0")
    first = materialize(
        usable.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    postings = first.select("doc_id", "n_shingles", F.posexplode("sketch").alias("place", "value"))
    hubs = postings.groupBy("value").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high")
    lists = materialize(postings.join(hubs, "value"))
    closest = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("shared"), "hub"))
    hub_pairs = (
        lists.select("doc_id", F.explode(F.array("low", "high")).alias("hub")).where("doc_id <> hub")
        .groupBy("doc_id", "hub").agg(F.count("*").alias("shared"))
        .withColumn("place", closest).where(f"place <= {HUBS}")
        .select(*_pair("doc_id", "hub")).distinct()
    )
    links = _linked(hub_pairs, first, documents, percent)

    labels = connected_components(links)
    lists = materialize(
        lists.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("value", "doc_id", F.coalesce("component", "doc_id").alias("component"), "n_shingles", (F.col("place") + 1).alias("place"))
    )
    spread = materialize(lists.select("value", "component").distinct().groupBy("value").agg(F.count("*").alias("spread")).where("spread > 1"))
    before = F.count_if(F.col("spread") > COMMON_LIST).over(Window.partitionBy("doc_id").orderBy("place"))
    lists = materialize(lists.join(spread, "value").withColumn("common_before", before))
    few = lists.where(f"spread <= {COMMON_LIST}").withColumn("place", F.col("place") - F.col("common_before"))
    at_risk = (
        lists.where(f"spread > {COMMON_LIST}")
        .groupBy("doc_id", "component").agg(F.count("*").alias("common"))
        .join(first.select("doc_id", F.size("sketch").alias("retained")), "doc_id")
        .where("5 * common >= 2 * retained").select("doc_id", "component")
    )
    rest = _list_pairs(few, percent).union(_rare_pairs(documents, at_risk, percent)).distinct()
    links = links.union(_linked(rest, first, documents, percent))

    labels = connected_components(links).select(F.col("node").alias("first_id"), "component")
    groups = first.select("print", F.col("doc_id").alias("first_id")).join(labels, "first_id", "left")
    groups = groups.select("print", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketched.join(groups, "print", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its near-duplicate component."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
