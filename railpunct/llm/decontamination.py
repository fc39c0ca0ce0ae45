"""Find benchmark items in documents, allowing for edits.

An item of m words may differ in e of them. Cut into e + 1 pieces, at least one
piece must stand unchanged in the document, so exact hits on the pieces' first
words find every place to look at, and Myers' bit-parallel edit distance decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.llm.text import PLAIN_WORD_BYTES, hash_words, text_chunks, window_hashes

ERROR_SHARE = 0.2
"""Words of an item that may be inserted, deleted or replaced, as a share of its length."""
PROBE_WORDS = 4
BLOCK_WORDS = 1_000_000
"""Words of benchmark items that are searched for in one pass over the documents."""
MATCH_SCHEMA = "doc_id long, item_id long, edits int, first_word long, last_word long"


def closest_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """(fewest edits that turn ``item`` into some part of ``text``, where the first such part ends)."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    mask, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = mask, 0, len(item)  # vertical steps of +1 and -1 in the current column
    best, end = edits, 0
    for at, word in enumerate(text, 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (~(diagonal | up) & mask)
        right_down = up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        if edits < best:
            best, end = edits, at
        right_up, right_down = (right_up << 1) & mask, (right_down << 1) & mask
        same |= down
        up = right_down | (~(same | right_up) & mask)
        down = right_up & same
    return best, end


def _ending_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """(edits, length) of the part of ``text``, up to its end, that is closest to ``item``."""
    row = list(range(len(item) + 1))  # edits between the last words of both, by words of the item
    best = (row[-1], 0)
    for length, word in enumerate(reversed(text), 1):
        above, row = row, [length]
        for i, other in enumerate(reversed(item), 1):
            row.append(min(above[i] + 1, row[-1] + 1, above[i - 1] + (word != other)))
        best = min(best, (row[-1], length))
    return best


def _word_hashes(texts: list[str]) -> Iterator[np.ndarray]:
    for _, data, offsets in text_chunks(pa.array(texts, pa.string())):
        words, ranges = hash_words(data, offsets, PLAIN_WORD_BYTES)
        yield from (words[a:b] for a, b in zip(ranges[:-1], ranges[1:]))


class ItemIndex:
    """The first words of all pieces of some items, by the number of words and their hash."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = []
        probes = defaultdict(lambda: defaultdict(set))
        for (item_id, _), words in zip(items, _word_hashes([text for _, text in items])):
            if len(words):
                budget = int(error_share * len(words))
                cuts = np.linspace(0, len(words), budget + 2).astype(int).tolist()
                for a, b in zip(cuts, cuts[1:]):
                    size = min(b - a, PROBE_WORDS)
                    probes[size][int(window_hashes(words[a : a + size], size)[0])].add((len(self.items), a))
                self.items.append((item_id, words.tolist(), budget))
        self.probes = {size: (np.array(sorted(found), np.uint64), dict(found)) for size, found in probes.items()}

    def matches(self, words: np.ndarray, ranges: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item id, edits, first word, last word) of the closest match per row and item."""
        starts = defaultdict(set)
        for size, (keys, found) in self.probes.items():
            windows = window_hashes(words, size)
            hits = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, windows), len(keys) - 1)] == windows)
            rows = np.searchsorted(ranges, hits, "right") - 1
            for at, row in zip(hits.tolist(), rows.tolist()):
                if at + size <= ranges[row + 1]:
                    for item, offset in found[int(windows[at])]:
                        starts[row, item].add(at - offset)
        for (row, item), places in starts.items():
            item_id, pattern, budget = self.items[item]
            low, high, best, reach = int(ranges[row]), int(ranges[row + 1]), None, -math.inf
            for start in sorted(places):
                if start <= reach:
                    continue  # the window before covers this start
                reach = start + budget
                first = max(low, start - budget)
                window = words[first : min(high, reach + len(pattern) + budget)].tolist()
                edits, end = closest_match(pattern, window)
                if edits <= budget and (best is None or edits < best[0]):
                    _, length = _ending_match(pattern, window[:end])
                    best = (edits, first + end - length - low, first + end - 1 - low)
            if best:
                yield row, item_id, *best


def _item_indexes(spark: SparkSession, items: DataFrame, error_share: float) -> Iterator[Broadcast[ItemIndex]]:
    """Indexes over all items of ``item_id, text``, each of about BLOCK_WORDS words."""
    block, size = [], 0
    for item in items.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item["item_id"], item["text"]))
        size += item["text"].count(" ") + 1
        if size >= BLOCK_WORDS:
            yield spark.sparkContext.broadcast(ItemIndex(block, error_share))
            block, size = [], 0
    yield spark.sparkContext.broadcast(ItemIndex(block, error_share))


def _matches(column: pa.Array, index: ItemIndex) -> Iterator[tuple[int, int, int, int, int]]:
    for first, data, offsets in text_chunks(column):
        for row, *match in index.matches(*hash_words(data, offsets, PLAIN_WORD_BYTES)):
            yield first + row, *match


def find_items(documents: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``doc_id, item_id, edits, first_word, last_word`` for each document and item it holds.

    Words are compared without case (A-Z) and ASCII punctuation. An item counts
    as held when some run of the document's words differs from it by at most
    ``error_share`` of the item's words; the closest run is reported, the first
    one if several are equally close. Null or empty texts hold and match
    nothing; repeated rows are reported each; other columns are ignored.
    ``items`` is read in blocks, each searched for in one pass.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(shared: Broadcast[ItemIndex]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = list(zip(*_matches(batch.column("text"), shared.value))) or [()] * 5
                doc_ids = batch.column("doc_id").take(pa.array(columns[0], pa.int64()))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, *(pa.array(c, t) for c, t in zip(columns[1:], types))], ["doc_id", "item_id", "edits", "first_word", "last_word"]
                )

        return documents.mapInArrow(scan, MATCH_SCHEMA)

    return reduce(DataFrame.union, map(search, _item_indexes(documents.sparkSession, items, error_share)))


def keep_without_items(documents: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``documents`` whose text holds no item as ``find_items`` finds them, with all their columns."""
    for shared in _item_indexes(documents.sparkSession, items, error_share):
        def keep(batches: Iterator[pa.RecordBatch], shared: Broadcast[ItemIndex] = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in _matches(batch.column("text"), shared.value)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
