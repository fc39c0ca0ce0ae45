"""The byte model against a plain version that follows each byte of a text."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from railpunct.llm import language_model
from railpunct.llm.language_model import NOVELTY, text_steps


def contexts(step: bytes, place: int) -> list[tuple]:
    """What stands before a byte, from the longest context to none."""
    short = [("two", step[max(place - 2, 0) : place], place == 1, place == 2), ("one", step[place - 1]), ("none",)]
    return [("long", step[:place]), *short] if place > 2 else short


def plain_score(text: str, seen: dict[tuple, Counter]) -> float:
    score = 0.0
    for step in text_steps(text):
        for place in range(1, len(step)):
            excluded: set[int] = set()
            for context in contexts(step, place):
                open_ = {b: n for b, n in seen[context].items() if b not in excluded}
                if open_:
                    escape = NOVELTY * len(open_)
                    chance = open_.get(step[place], escape) / (sum(open_.values()) + escape)
                    score += math.log10(chance)
                    if step[place] in open_:
                        break
                    excluded |= set(open_)
            else:
                score -= math.log10(256 - len(seen[("none",)]))
    return score


@pytest.mark.parametrize("most, shared", [(50_000, 1_000_000), (3, 5)])
def test_scores_equal_those_of_a_plain_model(spark, monkeypatch, most, shared):
    """Also where beginnings are split and most steps are looked up by a join."""
    monkeypatch.setattr(language_model, "SPLIT_STEPS", most)
    monkeypatch.setattr(language_model, "TRIE_BYTES", 20 * most)
    monkeypatch.setattr(language_model, "SHARED_STEPS", shared)
    rng = random.Random(5)
    words = ["the", "then", "them", "theme", "a", "an", "Été", "x\0y", *(f"https://a.b/{i}" for i in range(12))]
    texts = [" ".join(rng.choices(words, k=rng.randrange(9))) for _ in range(60)] + ["new words thereof", None, "", " \n"]
    seen: dict[tuple, Counter] = defaultdict(Counter)
    for text in texts[:40]:
        for step in text_steps(text):
            for place in range(1, len(step)):
                for context in contexts(step, place):
                    seen[context][step[place]] += 1
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(table, F.col("doc_id") < 40).collect()}
    assert found == pytest.approx({i: plain_score(t, seen) for i, t in enumerate(texts)})


def test_words_of_one_letter_count_once_wherever_their_steps_are_worked_on(spark, monkeypatch):
    """Words, known words and word frequencies, with every beginning in a batch of its own."""
    monkeypatch.setattr(language_model, "TRIE_BYTES", 1)
    texts = ["z b z cat", "z dog z b", "the b z", "x", "x y the", ""]
    counts = Counter(word for text in texts[:4] for word in [*text.split(), None])
    total, base = counts.total(), lambda n: math.log10((n + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_model.score_texts(table, F.col("doc_id") < 4).collect()}
    for i, text in enumerate(texts):
        seen = [counts[word] for word in [*text.split(), None]]
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(seen), sum(n > 0 for n in seen), total)
        assert found[i]["base_score"] == pytest.approx(sum(map(base, seen)))
