"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces that end at each
character; dynamic programming keeps the best score up to there and the number
of pieces on that path. Ties go to the longest last piece and neighbouring
unknown characters count as one piece, as unigram tokenizers have it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from railpunct.llm.token_ids import tokenizer_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
"""How far an unknown character scores below the worst piece."""
CACHED_WORDS = 600_000
LONGEST_CACHED = 64


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file, each with the log-probability that Zipf's law gives its rank."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1)]


def word_counter(vocabulary: list[tuple[str, float]]) -> Callable[[str], tuple[int, float]]:
    """A function from a word to its number of pieces and their score."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    single = {piece for piece, _ in vocabulary if len(piece) == 1}
    unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(word: str) -> tuple[int, float]:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in automaton.iter(word):
            ends[end].append(match)
        best, pieces, was_unknown = [0.0], [0], [False]
        for end, matches in enumerate(ends):
            top, start, is_unknown = -math.inf, end, False
            for length, score in sorted(matches, reverse=True):  # longest first: it keeps ties
                if (total := best[end + 1 - length] + score) > top:
                    top, start = total, end + 1 - length
            if word[end] not in single and (total := best[end] + unknown) > top:
                top, start, is_unknown = total, end, True
            best.append(top)
            pieces.append(pieces[start] + (not (is_unknown and was_unknown[start])))
            was_unknown.append(is_unknown)
        return pieces[-1], best[-1]

    return count


@lru_cache(maxsize=2)
def _text_counter(path: str) -> Callable[[str], tuple[int, float]]:
    count, known = word_counter(ranked_vocabulary(path)), {}

    def count_text(text: str) -> tuple[int, float]:
        if len(known) > CACHED_WORDS:
            known.clear()
        pieces, score = 0, 0.0
        for word in text.removeprefix(" ").split(" ") if text else ():
            found = known.get(word)
            if found is None:
                found = count(SPACE + word)
                if len(word) <= LONGEST_CACHED:
                    known[word] = found
            pieces += found[0]
            score += found[1]
        return pieces, score

    return count_text


def count_pieces(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_pieces, score`` for every row; ``vocabulary`` is a sentencepiece file.

    Spaces start a new word, as in the file's own tokenizer. Null and empty
    texts have no pieces and a score of 0. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_text = _text_counter(vocabulary)
        for batch in batches:
            found = [count_text(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "n_pieces", "score"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_pieces long, score double")


def document_piece_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents."""
    return count_pieces(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
