"""Groups spelling variants: words one edit apart, each pointing to its far more frequent form.

The vocabulary is a minimal acceptor. Composed with a transducer that makes one
edit, and with the acceptor again, it accepts the pairs of words that are one
edit apart. The work is divided by the state in which a composition starts:
the words that share their first letters, or their last ones.

Two words whose shorter one has m letters first differ at some place between 0
and m. Before that place both are equal, and so they are behind it. For a range
of places [from, to), all pairs that first differ there share their first
``from`` and last ``m - to`` letters, and form one part of the work. A part with
many words is divided again at the middle of its range, down to a single place.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.session import materialize

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
FORM_RATIO = 5
"""Times that a word's form must be as frequent as the word."""
SLIP_RATE = 199
"""One in so many words of a document loses a letter."""
PART_WORDS = 20_000
"""Words from which a part of the composition is divided."""
PART_PLACES = 64
"""Places from which a part is divided, however few words it has."""
COUNTED_AT_ONCE = 400_000

# Letters A-Z, a-z and U+00C0 to U+00FF, each a byte in Latin-1.
_WORD = re.compile(rb"[A-Za-z\xC0-\xFF]+")


def _utf8(word: bytes) -> bytes:
    return word if word.isascii() else word.decode("latin-1").encode()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = [w for w, n in counts.items() if n and len(w) >= LEAST_LETTERS]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            # Characters outside Latin-1 become question marks, which separate words as they do.
            words = _WORD.findall((text.as_py() or "").encode("latin-1", "replace").lower())
            counts.update(words)
            start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            slips = {w: h for w in set(words) if (h := zlib.crc32(_utf8(w), start)) % SLIP_RATE == 0}
            for word, n in Counter(filter(slips.__contains__, words)).items() if slips else ():
                at = slips[word] % len(word)
                counts[word] -= n
                counts[word[:at] + word[at + 1 :]] += n
            if len(counts) > COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
    yield counted()


def vocabulary(documents: DataFrame) -> DataFrame:
    """``word, n`` of the words of at least LEAST_LETTERS letters that occur LEAST_OCCURRENCES times or more.

    Words are runs of Latin letters, A-Z in lower case. In one of SLIP_RATE
    pairs of document and word, chosen by checksum, the word loses a letter
    throughout the document. A null text has no words, a null ``doc_id`` counts
    as empty, and rows that repeat count each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


class Composition:
    """Acceptors of equally long words that share their states, and the pairs one edit apart."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]  # state 0 accepts the end of a word
        self.states: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {(0, 0): [""]}

    def acceptor(self, words: list[str], at: int = 0) -> int:
        """The state that accepts the rest, from place ``at`` on, of sorted words."""
        if at == len(words[0]):
            return 0
        if len(words) == 1:
            arcs = {words[0][at]: self.acceptor(words, at + 1)}
        else:
            arcs = {letter: self.acceptor(list(same), at + 1) for letter, same in groupby(words, itemgetter(at))}
        state = self.states.setdefault(tuple(arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
        return state

    def common(self, a: int, b: int) -> list[str]:
        """What both states accept."""
        found = self.shared.get((a, b))
        if found is None:
            arcs, others = self.arcs[a], self.arcs[b]
            found = [c + rest for c in arcs if c in others for rest in self.common(arcs[c], others[c])]
            self.shared[a, b] = found
        return found

    def replaced(self, state: int) -> Iterator[tuple[str, str]]:
        """Pairs of words that differ in one letter."""
        arcs = self.arcs[state]
        for (c, a), (d, b) in combinations(arcs.items(), 2):
            for rest in self.common(a, b):
                yield c + rest, d + rest
        for c, a in arcs.items():
            for x, y in self.replaced(a):
                yield c + x, c + y

    def inserted(self, longer: int, shorter: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a word and the same with one letter less, each found at the last place that gives it.

        ``at_end`` tells whether the letter may be the last one.
        """
        arcs, others = self.arcs[longer], self.arcs[shorter]
        for c, a in arcs.items():
            if shorter or at_end:
                for rest in self.common(a, shorter):
                    if rest[:1] != c:
                        yield c + rest, rest
            if c in others:
                for x, y in self.inserted(a, others[c], at_end):
                    yield c + x, c + y


def near_pairs(shorter: list[str], longer: list[str], at_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart among sorted words of one length, and between these and words of one letter more."""
    machine = Composition()
    start = machine.acceptor(shorter)
    yield from machine.replaced(start)
    if longer:
        yield from machine.inserted(machine.acceptor(longer), start, at_end)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part and word: how many near words the part has, and the most frequent of them."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out: list[tuple] = []

    def found() -> pa.RecordBatch:
        columns = zip(*out) if out else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "near_n", "near"])

    for (m, start, stop, _, _), part in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
        part = list(part)
        shorter = [row[5] for row in part if len(row[5]) == m]
        if len(part) < 2 or not shorter:
            continue
        n = {row[5]: row[6] for row in part}
        head, tail = shorter[0][:start], shorter[0][stop:]
        longer = [row[5][start : stop + 1] for row in part if len(row[5]) > m]
        near: dict[str, tuple] = {}
        for pair in near_pairs([word[start:stop] for word in shorter], longer, at_end=not tail):
            a, b = (head + x + tail for x in pair)
            for word, other in ((a, b), (b, a)):
                count, best = near.get(word, (0, (0, "")))
                near[word] = count + 1, min(best, (-n[other], other))
        out += [(word, count, -best[0], best[1]) for word, (count, best) in near.items()]
        if len(out) > COUNTED_AT_ONCE:
            yield found()
            out.clear()
    yield found()


PART = ("m", "start", "stop", "head", "tail")


def _in_part(rows: DataFrame, ranges: Column) -> DataFrame:
    """``PART, word, n`` for each range of places of a word, which are ``(m, start, stop)``."""
    return rows.select("word", "n", F.inline(ranges)).select(
        "m", "start", "stop", F.expr("left(word, start)").alias("head"), F.expr("right(word, m - stop)").alias("tail"), "word", "n"
    )


def _halves(m: Column, start: Column, stop: Column) -> list[Column]:
    middle = F.floor((start + stop) / 2).cast("int")
    return [F.struct(m.alias("m"), a.alias("start"), b.alias("stop")) for a, b in ((start, middle), (middle, stop))]


def _parts(words: DataFrame, part_words: int) -> DataFrame:
    """The words of every part of the composition, parts of too many words divided."""
    length, none = F.length("word"), F.lit(0)
    # A word is the shorter one or equally long, or the longer one by a letter.
    rows = materialize(_in_part(words, F.array(*_halves(length, none, length), *_halves(length - 1, none, length - 1))))
    places = F.col("stop") - F.col("start")
    divisible = ((F.col("count") > part_words) & (places > 1)) | ((F.col("count") > 1) & (places > PART_PLACES))
    done = None
    while True:
        large = materialize(rows.groupBy(*PART).count().where(divisible).drop("count"))
        if large.isEmpty():
            return rows if done is None else done.union(rows)
        small = rows.join(large, list(PART), "left_anti").select(rows.columns)
        done = small if done is None else done.union(small)
        rows = materialize(_in_part(rows.join(large, list(PART), "left_semi"), F.array(*_halves(*map(F.col, PART[:3])))))


def _roots(links: DataFrame) -> DataFrame:
    """``word, root``: where the links ``word, form`` end. Each pass doubles the links followed."""
    links = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of distinct words and their counts ``word, n``.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. A word's form is its near word of largest ``n`` (of equal
    ones, the first in code-point order) if that is at least FORM_RATIO times
    as frequent; ``root`` is where following the forms ends. Null words are
    left out, other columns ignored.
    """
    words = materialize(words.select("word", F.col("n").cast("long")).where("word is not null"))
    near = (
        _parts(words, part_words).repartition(*PART).sortWithinPartitions(*PART, "word")
        .mapInArrow(_near_words, "word string, n_near long, near_n long, near string")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
        )
    )
    return found.join(_roots(found.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(vocabulary(spark.read.parquet(f"{tables}/documents.parquet")))
