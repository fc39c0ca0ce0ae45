"""Log-probabilities of texts by prediction by partial matching.

A text is coded byte by byte as its words with a space after each, between two
line ends; the first one is known. Each byte is predicted from a trie of byte
contexts. The longest context is everything since the current word began, and
for the first byte of a word the whole word before it. Then come the last two
bytes (told apart where they begin a word), the last one and none. Where a context has never been followed
by the byte, the model escapes to the next shorter one, which leaves out all
bytes that the longer one would have predicted (symbol exclusion). The chance
of an escape grows with the number of different bytes seen so far.

So a text falls into steps, each a word with the first byte of the next one,
and the score of a step is the same wherever it stands. The trie is built from
the distinct steps of the training texts. Contexts of three bytes and more only
meet within steps that begin alike, so steps are dealt out by their beginnings
and each task holds its branches of the trie alone. Beginnings with too many
steps for one task (as of web addresses) are split by the next byte, and the
counts at the fork are shared. Shorter contexts number 131,072 at most and are
shared with all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.llm.text import find_words, mix, power_tables, text_chunks
from railpunct.llm.toxicity import fold
from railpunct.session import materialize

END = b"\n"
"""The sign before and after a text; no word holds this byte."""
LOCAL_CONTEXT = 3
"""Bytes of a step from which contexts are found among steps that begin alike."""
NOVELTY = 0.25
"""Weight of an escape for each different byte seen, against 1 for each byte counted.

Leaving each word out in turn shows rates of new letters close to this."""
SHARED_STEPS = 1_000_000
"""Commonest steps whose scores every task knows (32 MB); the others are looked up by a join."""
SMOOTHING = 0.1
"""Count that the word-frequency baseline adds to every word."""
COUNTED_STEPS = 400_000
"""Distinct steps that a task counts before it passes their counts on."""
TRIE_BYTES = 1 << 20
"""Bytes of steps from which their branches are worked on."""
SPLIT_STEPS = 50_000
"""Steps that share a beginning from which it is split."""


def text_steps(text: str | None) -> list[bytes]:
    """The steps of a text: each word, from the sign before the first, with the first byte of the next."""
    words = (text or "").encode().lower().split()
    return [b"%b %b" % step for step in zip([END, *words], [*(w[:1] for w in words), END])]


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}

    def counted() -> pa.RecordBatch:
        steps = [*dict.fromkeys(chain(*seen.values()))]
        columns = [pa.array(steps, pa.binary()), *(pa.array([seen[x].get(w, 0) for w in steps], pa.int64()) for x in (True, False))]
        return pa.RecordBatch.from_arrays(columns, ["step", "trained", "other"])

    for batch in batches:
        for text, training in zip(batch.column("text"), batch.column("training").to_pylist()):
            seen[training].update(text_steps(text.as_py()))
            if len(seen[True]) + len(seen[False]) > COUNTED_STEPS:
                yield counted()
                seen = {True: Counter(), False: Counter()}
    yield counted()


def _step_ids(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """A hash per step from that of its word (0 for the sign before a text) and the byte that follows."""
    return mix(words + following.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _text_step_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each row's steps, and the rows' offsets in them."""
    words, begins = find_words(data, offsets)
    ranges = np.searchsorted(begins, offsets)
    first = data[begins]
    first = first + 32 * ((first >= 65) & (first <= 90)).astype(np.uint8)
    return _step_ids(np.insert(words, ranges[:-1], 0), np.insert(first, ranges[1:], END[0])), ranges + np.arange(len(ranges))


def _ids_of(steps: list[bytes]) -> np.ndarray:
    words = []
    for _, data, offsets in text_chunks(pa.array([s[:-2].decode() for s in steps], pa.large_string())):
        found, begins = find_words(data, offsets)
        hashes = np.zeros(len(offsets) - 1, np.uint64)
        hashes[np.searchsorted(offsets, begins, "right") - 1] = found
        words.append(hashes)
    return _step_ids(np.concatenate(words), np.array([s[-1] for s in steps]))


def _symbols(steps: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(step, place in it, byte, short context) for every byte.

    The short context is the last two bytes, with a mark where they begin the step.
    """
    x = np.frombuffer(b"".join(steps), np.uint8).astype(np.int64)
    size = np.array([len(s) for s in steps])
    starts = np.cumsum(size) - size
    step = np.repeat(np.arange(len(steps)), size)
    place = np.arange(len(x)) - starts[step]
    before = np.where(place > 1, np.roll(x, 2), 32)
    return step, place, x, before << 8 | np.roll(x, 1) | (place == 2) << 16


def _short_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            step, place, symbol, context = _symbols(batch.column("step").to_pylist())
            coded = place > 0  # the first byte belongs to the step before
            keys, at = np.unique((context << 8 | symbol)[coded], return_inverse=True)
            n = np.bincount(at, batch.column("trained").to_numpy()[step[coded]])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], ["key", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray, default: float | np.ndarray = 0.0) -> np.ndarray:
    """The values of the wanted ones among sorted keys."""
    if not len(keys):
        return np.zeros(len(wanted)) + default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


class Order:
    """Counts of symbols after the contexts of one length."""

    def __init__(self, context: np.ndarray, symbol: np.ndarray, n: np.ndarray):
        self.keys, at = np.unique(context << 8 | symbol, return_inverse=True)
        self.n = np.bincount(at, n, len(self.keys)).astype(np.float64)
        self.contexts, self.owner = np.unique(self.keys >> 8, return_inverse=True)
        self.total = np.bincount(self.owner, self.n, len(self.contexts))
        self.distinct = np.bincount(self.owner, minlength=len(self.contexts)).astype(np.float64)

    def count(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        return _find(self.keys, context << 8 | symbol, self.n)

    def sums(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(symbols counted, distinct symbols) after each context."""
        return _find(self.contexts, context, self.total), _find(self.contexts, context, self.distinct)

    def hidden_in(self, shorter: Order, shorten) -> None:
        """Note how much of the shorter contexts' counts this order's symbols make up."""
        self.hidden = np.bincount(self.owner, shorter.count(shorten(self.keys >> 8), self.keys & 255), len(self.contexts))

    def hides(self, context: np.ndarray) -> np.ndarray:
        return _find(self.contexts, context, self.hidden)


class ShortContexts:
    """The trie down to contexts of two bytes."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        context, symbol = keys >> 8, keys & 255
        self.two = Order(context, symbol, n)
        self.one = Order(context & 255, symbol, n)
        self.none = Order(np.zeros_like(symbol), symbol, n)
        self.two.hidden_in(self.one, lambda c: c & 255)
        self.one.hidden_in(self.none, np.zeros_like)

    def log_probability(self, symbol, context, open_, hidden, hidden_distinct) -> np.ndarray:
        """log10 of each byte's probability where ``open_``, after longer contexts that hide some bytes."""
        out, open_ = np.zeros(len(symbol)), open_.copy()
        for order, own in ((self.two, context), (self.one, context & 255), (self.none, np.zeros_like(context))):
            total, distinct = order.sums(own)
            left, kinds = np.maximum(total - hidden, 0), np.maximum(distinct - hidden_distinct, 0)
            new = NOVELTY * kinds
            there = open_ & (kinds > 0)
            count = order.count(own, symbol)
            coded = there & (count > 0)
            out[coded] += np.log10(count[coded] / (left + new)[coded])
            escaped = there & ~coded
            out[escaped] += np.log10(new[escaped] / (left + new)[escaped])
            open_ &= ~coded
            if order is not self.none:
                hidden, hidden_distinct = order.hides(own), distinct
        return out - open_ * np.log10(np.maximum(256 - self.none.distinct.sum(), 1))


def _paths(place: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """A hash of the step's bytes up to each one: its node in the trie."""
    power, inverse = power_tables(len(symbol))
    start = np.arange(len(symbol)) - place
    terms = (symbol + 1).astype(np.uint64) * power
    sums = np.cumsum(terms, dtype=np.uint64)
    return mix((sums - sums[start] + terms[start]) * inverse[start] + place.astype(np.uint64))


class Forks(NamedTuple):
    """Nodes whose branches are spread over tasks, by path."""

    beginnings: frozenset[bytes]
    path: np.ndarray
    count: np.ndarray
    kinds: np.ndarray
    hidden: np.ndarray


def find_forks(steps: DataFrame, short: ShortContexts) -> Forks:
    """The beginnings with over SPLIT_STEPS steps, one byte longer at a time.

    There is at most one of a length for each SPLIT_STEPS distinct steps. A
    word with its space is never split: at most 256 steps share it.
    """
    found, length, crowded = [], LOCAL_CONTEXT, steps
    while True:
        begin = F.substring("step", 1, length)
        level = (
            crowded.groupBy(begin.alias("begin"))
            .agg(F.count("*").alias("steps"), F.sum("trained").alias("n"),
                 F.collect_set(F.when(F.col("trained") > 0, F.substring("step", length + 1, 1))).alias("next"))
            .where((F.col("steps") > SPLIT_STEPS) & ~F.contains("begin", F.lit(b" "))).drop("steps").collect()
        )
        if not level:
            break
        found += level
        crowded = steps.where(begin.isin([bytes(r["begin"]) for r in level]))
        length += 1
    rows = []
    for begin, n, following in found:
        following = np.array([b[0] for b in following], np.int64)
        _, place, symbol, _ = _symbols([bytes(begin)])
        context = np.full(len(following), begin[-2] << 8 | begin[-1])
        rows.append((_paths(place, symbol)[-1], n, len(following), short.two.count(context, following).sum()))
    path, *values = (np.array(c, t) for c, t in zip(zip(*sorted(rows)) if rows else [()] * 4, (np.uint64, *[np.float64] * 3)))
    return Forks(frozenset(bytes(r["begin"]) for r in found), path, *values)


def _deal(forks: Forks):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Name the beginning by which each step is dealt out: the shortest one that is not split."""
        for batch in batches:
            begins = []
            for step in batch.column("step").to_pylist():
                length = 2 if step[1:2] == b" " else LOCAL_CONTEXT  # a word stays with its space, where it is counted
                while step[:length] in forks.beginnings:
                    length += 1
                begins.append(step[:length])
            yield batch.append_column("begin", pa.array(begins, pa.binary()))

    return deal


def step_scores(steps: list[bytes], trained: np.ndarray, short: ShortContexts, forks: Forks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log10 probability, count of its word, whether it is the first one of its word) for each step.

    ``steps`` holds all steps with the same beginnings; only forks have others elsewhere.
    """
    step, place, symbol, context = _symbols(steps)
    path, first, node = np.unique(_paths(place, symbol), return_index=True, return_inverse=True)
    count = np.bincount(node, trained[step], len(first))
    parent = np.where(place[first] > 0, node[np.maximum(first - 1, 0)], -1)
    children = np.flatnonzero((count > 0) & (parent >= 0))
    kinds = np.bincount(parent[children], minlength=len(first)).astype(np.float64)
    # What the bytes seen after a long context make up of the counts of its last two bytes.
    hidden = np.bincount(parent[children], short.two.count(context[first[children]], symbol[first[children]]), len(first))
    count, kinds, hidden = (_find(forks.path, path, there, here) for there, here in ((forks.count, count), (forks.kinds, kinds), (forks.hidden, hidden)))
    long = place >= LOCAL_CONTEXT
    above = np.where(long, np.roll(node, 1), 0)
    total, distinct, own = np.where(long, count[above], 0), np.where(long, kinds[above], 0), count[node]
    known, new = total > 0, NOVELTY * distinct
    coded = known & (own > 0)
    out = np.zeros(len(symbol))
    out[coded] = np.log10(own[coded] / (total + new)[coded])
    escaped = known & ~coded
    out[escaped] = np.log10(new[escaped] / (total + new)[escaped])
    out += short.log_probability(symbol, context, ~coded & (place > 0), np.where(known, hidden[above], 0), distinct)
    word = node[np.cumsum([len(s) for s in steps]) - 2]  # the node of the space after it
    leads = np.zeros(len(steps), bool)
    leads[np.unique(word, return_index=True)[1]] = True
    return np.bincount(step, np.where(place > 0, out, 0), len(steps)), count[word], leads


def _score_steps(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by step; they are cut where the beginning changes."""
        waiting, waiting_bytes = [], 0

        def scored(table: pa.Table) -> pa.RecordBatch:
            steps, trained = table["step"].to_pylist(), table["trained"].to_numpy()
            found, word_count, leads = step_scores(steps, trained, *model.value)
            columns = [_ids_of(steps), word_count.astype(np.int64), leads, found, trained + table["other"].to_numpy()]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "word_count", "leads", "score", "uses"])

        for batch in batches:
            waiting.append(batch)
            waiting_bytes += batch.column("step").nbytes
            if waiting_bytes >= TRIE_BYTES:
                table = pa.Table.from_batches(waiting)
                begins = table["begin"].to_pylist()
                cut = next((i + 1 for i in range(len(begins) - 2, -1, -1) if begins[i] != begins[-1]), 0)
                if cut:
                    yield scored(table[:cut])
                    waiting = table[cut:].to_batches()
                    waiting_bytes = sum(map(len, table[cut:]["step"].to_pylist()))
        if sum(map(len, waiting)):
            yield scored(pa.Table.from_batches(waiting))

    return score


def _score_texts(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up the shared steps of each text and list the others."""
        known_ids, *values = shared.value
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                ids, ranges = _text_step_ids(data, offsets)
                at = np.minimum(np.searchsorted(known_ids, ids), len(known_ids) - 1)
                there = known_ids[at] == ids
                known, base, model = (np.add.reduceat(np.where(there, v[at], 0), ranges[:-1]) for v in values)
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~there)])[ranges], pa.int32()), pa.array(ids[~there]))
                columns = [pa.array(np.diff(ranges)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(model), rare]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, len(offsets) - 1) for c in ("row", "doc_id", "training")), *columns],
                    ["row", "doc_id", "training", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    return score


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """``doc_id, training, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from the rows where ``training`` holds and scores all.
    ``score`` is the log10 probability of the text, ``base_score`` that under
    smoothed word frequencies. Null and empty texts consist of the end sign.
    Repeated rows count and are scored each; other columns are ignored.
    """
    share = documents.sparkSession.sparkContext.broadcast
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)).alias("training"), F.col("text").cast("string")
    )
    steps = materialize(
        rows.select("text", "training").mapInArrow(_count_steps, "step binary, trained long, other long")
        .groupBy("step").agg(F.sum("trained").alias("trained"), F.sum("other").alias("other"))
    )
    contexts = (
        steps.where("trained > 0").select("step", "trained").mapInArrow(_short_contexts, "key long, n long")
        .groupBy("key").agg(F.sum("n").alias("n")).toArrow()  # at most 256 for each short context
    )
    short = ShortContexts(contexts["key"].to_numpy(), contexts["n"].to_numpy())
    forks = find_forks(steps, short)
    scored = materialize(
        steps.mapInArrow(_deal(forks), "step binary, trained long, other long, begin binary")
        .repartition("begin").sortWithinPartitions("step")
        .mapInArrow(_score_steps(share((short, forks))), "id long, word_count long, leads boolean, score double, uses long")
    )
    # Every step has one word: the sign before a text stands for the one after it.
    total, distinct = scored.agg(F.coalesce(F.sum(F.when(F.col("leads"), F.col("word_count"))), F.lit(0)), F.count_if(F.col("leads") & (F.col("word_count") > 0))).first()
    base = F.log10((F.col("word_count") + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    scored = scored.select("id", (F.col("word_count") > 0).cast("long").alias("n_known"), base.alias("base_score"), "score", "uses")
    common = scored.orderBy(F.desc("uses"), "id").limit(SHARED_STEPS).drop("uses").toArrow().sort_by("id")
    parts = materialize(
        rows.mapInArrow(
            _score_texts(share([c.to_numpy() for c in common.columns])),
            "row long, doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>",
        )
    )
    sums = ["n_known", "base_score", "score"]
    rare = (
        parts.select("row", F.explode("rare").alias("id")).join(scored.drop("uses"), "id")
        .groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in sums])
    )
    total_of = lambda c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0))
    return parts.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", total_of("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        total_of("base_score").alias("base_score"), total_of("score").alias("score"),
    )


def document_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; those of fold 0 of 10 are held out from training."""
    scored = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), fold("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
