"""Toxicity of documents, seen through disguised spelling.

A disguised word is a noisy copy of a plain one: letters were swapped for
look-alike signs, repeated or spaced out. Each such word opens a lattice of
possible letters, and the most likely path under a character language model is
the word that counts. Restored words and their beginnings, which carry the
stem in inflected languages, are then scored by how often they occur in toxic
and in clean labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.llm.text import shingle_sets
from railpunct.session import materialize

# Signs and the letters that they stand for in disguised words.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}

THRESHOLD = 0.7
"""Score from which a document counts as toxic."""
STEM_LENGTHS = (3, 4, 5, 6)
DOUBT = 6.0
"""Clean documents that every word is credited with, so that rare words prove nothing."""
LEAST_EVIDENCE = 0.5
LEVEL = 0.02
"""Score of a document without any telling word."""
CACHED_WORDS = 600_000
COUNTED_WORDS = 1_000_000
"""Words and stems that a task counts before it passes the counts on."""
KNOWN_WORD = 3
"""Labelled documents that make a word known, which helps to tell spaced-out words apart."""
KNOWN_SHARE = 1.5e-4
"""Share of the labelled documents that a known word must also be in. It bounds the words that a large corpus makes known."""
LETTERS_SHARE = 1e-5
"""Letter triples that are rarer than one in so many labelled documents count as unseen."""
NEW_WORDS = 0.05
"""Share of words that are not known."""
LONGEST_WORD = 40
"""A run of more letters than this, repeated ones aside, is no word and counts for nothing."""

_EDGES = re.compile(r"^[^\w@$!|+(€£¡]+|[^\w]+$")
_DISGUISED = re.compile(r"[0-9@$!|+(€£¡._*-]|(.)\1\1")
_SPACED = re.compile(r"(?<!\S)\S(?:[ ._*-]+[^\s._*-](?!\S)){3,}|(?<!\S)\S(?: \S){3,}(?!\S)")
_JOINTS = str.maketrans("", "", "._*- ")
_STRETCHED = re.compile(r"(.)\1{3,}")
_BETWEEN = re.compile(r"(?:[^\w@$!|+(€£¡]|_)+")


class LetterModel:
    """Probabilities of a letter after the two before it, and of known words."""

    def __init__(self, counts: dict[str, int], words: dict[str, int] | None = None):
        self.words = words or {}
        self.all_words = sum(self.words.values())
        self.triples, self.pairs = dict(counts), defaultdict(int)
        for letters, n in counts.items():
            self.pairs[letters[:2]] += n
        self.letters = len({x[2] for x in counts}) + 1

    def score(self, before: str, letter: str) -> float:
        return math.log((self.triples.get(before + letter, 0) + 0.1) / (self.pairs.get(before, 0) + 0.1 * self.letters))

    def split(self, text: str) -> list[str]:
        """The likeliest words that make up a text without spaces."""
        best = [(0.0, 0)] + [(-math.inf, 0)] * len(text)
        for start in range(len(text)):
            spelled, last = math.log(NEW_WORDS), "  "
            for end in range(start + 1, min(start + LONGEST_WORD, len(text)) + 1):
                letter = text[end - 1]
                spelled, last = spelled + self.score(last, letter), last[1] + letter
                known = self.words.get(text[start:end])
                total = best[start][0] + (math.log(known / self.all_words) if known else spelled + self.score(last, " "))
                best[end] = max(best[end], (total, start))
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


def restore(word: str, model: LetterModel, spaced_out: bool = False) -> str:
    """The likeliest plain spelling of a lower-case word.

    Signs may stand for letters, runs of three or more equal letters for one or
    two, and joints between letters for nothing. Where words are ``spaced_out``,
    a new one may begin at any letter. A word without letters or look-alikes
    stays as it is.
    """
    lattice = []
    for run in re.finditer(r"(.)\1*", word.translate(_JOINTS)):
        letters = [*LOOK_ALIKES.get(run[1], run[1])]
        size = len(run[0])
        choices = [x * n for x in letters for n in ((1, 2) if size > 2 else (size,))]
        if spaced_out:
            choices += [f"{x[0]} {x[0]}" for x in choices if len(x) == 2]
            choices += [f" {x}" for x in choices if lattice]
        lattice.append(choices)
    paths: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    for choices in [*lattice, [" "]]:
        reached: dict[str, tuple[float, tuple]] = {}
        for before, (score, trail) in paths.items():
            for choice in choices:
                total, last = score, before
                for letter in choice:
                    total, last = total + model.score(last, letter), "  " if letter == " " else last[1] + letter
                if last not in reached or total > reached[last][0]:
                    reached[last] = (total, (trail, choice))
        paths = reached
    trail, chosen = paths["  "][1], []
    while trail:
        trail, choice = trail
        chosen.append(choice)
    return "".join(reversed(chosen)).strip() if lattice else word


def _words(text: str) -> set[str]:
    """The distinct lower-case words of a text, and its runs of spaced-out letters, spaces included."""
    words = set(text.split())
    if sum(len(w) == 1 for w in words) > 2:
        words.update(m[0] for m in _SPACED.finditer(text))
    return words


def _parts(word: str) -> Iterator[str]:
    yield word
    for n in STEM_LENGTHS:
        if n < len(word):
            yield word[:n] + "…"


class ToxicityModel:
    """Scores texts by their telling words, taken as independent signs."""

    def __init__(self, evidence: dict[str, float], letters: LetterModel):
        self.evidence, self.letters, self.known = evidence, letters, {}

    def word_score(self, word: str) -> float:
        if " " in word:
            return 1 - math.prod(1 - self.word_score(x) for x in {*self.letters.split(restore(word, self.letters, True).replace(" ", ""))})
        plain, found = _EDGES.sub("", word), 0.0
        if len(plain) > LONGEST_WORD:
            plain = _STRETCHED.sub(r"\1\1\1", plain)
        if 0 < len(plain) <= LONGEST_WORD:
            found = max(self.evidence.get(x, 0.0) for x in _parts(plain))
            if not found and _DISGUISED.search(plain):
                found = max(self.evidence.get(x, 0.0) for x in _parts(restore(plain, self.letters)))
        if not found and len(inner := _BETWEEN.split(plain)) > 1:
            found = max((self.word_score(x) for x in {*inner} if len(x) >= min(STEM_LENGTHS)), default=0.0)
        return found

    def score(self, text: str | None) -> float:
        words, known = _words((text or "").lower()), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in words.difference(known):
            known[word] = self.word_score(word)
        return 1 - (1 - LEVEL) * math.prod(1 - known[word] for word in words)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class by word and stem, and the words' letter triples; a part may come several times."""
    seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
    triples: Counter = Counter()

    def found() -> Iterator[pa.RecordBatch]:
        for kind, counts in (("toxic", seen[1]), ("clean", seen[0]), ("letters", triples)):
            yield pa.RecordBatch.from_arrays([pa.repeat(kind, len(counts)), pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["kind", "part", "n"])
            counts.clear()

    for batch in batches:
        for text, toxic in zip(_unpack(batch), batch.column("toxic").to_pylist()):
            own = _words(text.as_py().lower())
            words = {w for x in own if 0 < len(w := _EDGES.sub("", x.translate(_JOINTS) if " " in x else x)) <= LONGEST_WORD}
            seen[toxic].update({part for word in words for part in _parts(word)})
            for word in words:
                if word.isalpha():
                    padded = f"  {word} "
                    triples.update(padded[i : i + 3] for i in range(len(padded) - 2))
            if len(seen[0]) + len(seen[1]) + len(triples) > COUNTED_WORDS:
                yield from found()
    yield from found()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, which halves what is moved to its label and its near copies."""
    for batch in batches:
        packed = [zlib.compress(text.as_py().encode(), 1) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def _unpack(batch: pa.RecordBatch) -> pa.Array:
    return pa.array([zlib.decompress(text.as_py()).decode() for text in batch.column("packed")], pa.string())


def _smallest_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = [int(values[0].view("int64")) if len(values) else None for _, values in shingle_sets(_unpack(batch), 5)]
        yield batch.append_column("likeness", pa.array(first, pa.int64()))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of all rows of ``doc_id, toxic`` whose label is 0 or 1.

    Near copies count once, as the text with the smallest id, since all words of
    a copied text would look telling. Null labels and texts are left out.
    """
    labelled = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    texts = (
        documents.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pack, "doc_id long, packed binary")
        .join(labelled.hint("shuffle_hash"), "doc_id").select("doc_id", "toxic", "packed")
        .mapInArrow(_smallest_shingle, "doc_id long, toxic int, packed binary, likeness long")
        .groupBy("likeness").agg(F.min(F.struct("doc_id", "toxic", "packed")).alias("first")).select("first.toxic", "first.packed")
    )
    size = labelled.count()
    counts = materialize(
        texts.mapInArrow(_count, "kind string, part string, n long").groupBy("part").pivot("kind", ["toxic", "clean", "letters"]).agg(F.sum("n")).na.fill(0)
    )
    # A stem is judged without the documents of its commonest toxic word, which speaks for itself.
    stems = F.explode(F.array_compact(F.array(*[F.when(F.length("part") > n, F.concat(F.substring("part", 1, n), F.lit("…"))) for n in STEM_LENGTHS])))
    main_words = counts.where("toxic > 0 and not endswith(part, '…')").select(stems.alias("part"), "toxic").groupBy("part").agg(F.max("toxic").alias("main"))
    judged = counts.where("toxic > 0").join(main_words, "part", "left").withColumn(
        "toxic", F.when(F.col("part").endswith("…"), F.col("toxic") - F.col("main")).otherwise(F.col("toxic"))
    )
    evidence = F.col("toxic") / (F.col("toxic") + F.col("clean") + DOUBT)
    telling = judged.select("part", evidence.alias("evidence")).where(f"evidence >= {LEAST_EVIDENCE}")
    known = counts.where(f"toxic + clean >= {max(KNOWN_WORD, KNOWN_SHARE * size)} and part rlike '^\\\\p{{L}}+$'").select("part", (F.col("toxic") + F.col("clean")).alias("n"))
    return ToxicityModel(  # common or telling parts only, however many texts there are
        {r["part"]: r["evidence"] for r in telling.collect()},
        LetterModel({r["part"]: r["letters"] for r in counts.where(f"letters > 0 and letters >= {LETTERS_SHARE * size}").collect()}, {r["part"]: r["n"] for r in known.collect()}),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row: 0 to 1, higher for toxic texts.

    Null and empty texts get the score of a text without telling words. Rows
    that repeat are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def keep_clean(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text.as_py()) < threshold for text in batch.column("text")], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; those of fold 1 of 3 are held out from fitting."""
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(fold("doc_id", 3) != 1))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
