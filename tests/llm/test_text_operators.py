"""Text operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from railpunct.llm import language_model, piece_counts, quality, simple8b, toxicity
from railpunct.llm.decontamination import closest_match, find_items
from railpunct.llm.licences import RULES, SENTENCES, find_licences
from railpunct.llm.near_duplicates import near_duplicates
from railpunct.llm.nearest_vectors import nearest_vectors
from railpunct.llm.packing import pack_documents, packing_plan
from railpunct.llm.text import text_chunks
from railpunct.llm.token_files import read_token_files, write_token_files
from railpunct.llm.token_ids import text_encoder, tokenizer_file

# Made up for the tests: white space of all kinds, control characters, special-token strings, ties and long runs.
ODD_TEXTS = [None, "", " \n ", "one", " a  b   c\n\n  d \n e\t", "x y z'll don't  ", "\x1c!\x1d?\x85q", "<|endoftext|> a", "日本語 テキスト", "a" * 3000 + " b", "ΣΑΣ"]
SCHEMA = "doc_id long, text string, score double, component long, value string"


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    base = [[word() for _ in range(rng.randint(5, 120))] for _ in range(25)]
    passage = [word() for _ in range(60)]
    near = [[w if rng.random() > 0.03 else word() for w in rng.choice(base)] for _ in range(60)]
    shared = [passage + [word() for _ in range(rng.randint(3, 25))] for _ in range(40)]
    return [" ".join(x) for x in base + near + shared + base[:5]] + ODD_TEXTS


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for t in texts]
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())
    assert len(set(component)) < len(texts) - 40


def test_near_duplicates_within_a_passage_that_many_documents_share(spark):
    passage = [f"shared{i}" for i in range(80)]
    # Made up for the test: a shared passage, then words of the document's own. Short endings leave two documents similar enough.
    tails = [8 + i % 20 for i in range(90)]
    texts = [" ".join(passage + [f"own{i}x{j}" for j in range(tail)]) for i, tail in enumerate(tails)]
    sizes = [76 + tail for tail in tails]
    linked = [any(i != k and 100 * 76 >= 75 * (n + m - 76) for k, m in enumerate(sizes)) for i, n in enumerate(sizes)]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: 0 if link else i for i, link in enumerate(linked)}
    assert 20 < sum(linked) < 90


def test_near_duplicates_that_share_a_common_phrase_and_template_text(spark):
    # Made up for the test: in each family two short texts are alike but for the last word; four others hold parts of them.
    families, phrase = 60, [f"shared{i}" for i in range(9)]
    low, pairs, high = [], [], []
    for f in range(families):
        whole = phrase + [f"body{f}x{i}" for i in range(7)]
        pairs += [whole + [f"end{f}x{k}"] for k in range(2)]
        for k, others in enumerate((low, high)):
            others += [part + [f"own{f}x{k}x{j}x{i}" for i in range(6)] for j, part in enumerate((whole[5:13], whole[8:]))]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, map(" ".join, low + pairs + high))).collect()}
    assert found == {i: i - (2 * families <= i < 4 * families and i % 2) for i in range(6 * families)}


@pytest.mark.parametrize("name, plain", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_equal_those_of_whole_texts(name, plain, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [*texts, "a <|startoftext|> b", "  <|endoftext|>\n c's<|endoftext|>d <|end", "a.Σ! (x-ray's)'s 2nd,3RD...\n'tis a_b|c é.É e\u0301, https://a.b/c?d=1&e"]
    found = text_encoder(tokenizer_file(name), plain)(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("n, high", itertools.product((0, 1, 255, 256, 257, 3000), (1, 2, 50_000, 2**33, 2**63)))
def test_packed_integers_round_trip(n, high):
    values = np.random.default_rng(n).integers(0, high, n, dtype=np.uint64)
    values[100:600] = 0
    assert (simple8b.decode(simple8b.encode(values)) == values).all()


def test_token_files_round_trip(spark, scratch, texts):
    path = tokenizer_file("word_bpe_49k.json")
    write_token_files(documents(spark, texts), f"{scratch}/tokens", path)
    rows = sorted(read_token_files(spark, f"{scratch}/tokens").collect())
    expected, start = text_encoder(path, True)(texts), 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row["start"], row["ids"]) == (start, ids + (2).to_bytes(4, "little"))
        start += row["n_tokens"]


def test_packing_leaves_no_gap_and_cuts_only_long_documents(spark, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = pack_documents(documents(spark, texts), path, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all() and ends.max() <= 64
    for doc_id, ids in enumerate(text_encoder(path, False)(texts)):
        ids += bytes(4)
        own = rows[rows["doc_id"] == doc_id].sort_values("piece")
        assert own["length"].sum() * 4 == len(ids) and len(own) == -(-len(ids) // 256)
        assert [zlib.crc32(ids[4 * s : 4 * (s + n)]) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    assert rows["sequence_id"].nunique() <= math.ceil(rows["length"].sum() / 64) + 2


def test_large_pieces_share_sequences_in_pairs():
    plan = packing_plan({60: 1, 50: 2, 40: 3}, 100)
    assert len({first + k for _, a, b, each, first, _ in plan for k in range((b - a) // each)}) == 3


def test_piece_counts_equal_a_unigram_tokenizer(texts):
    vocabulary = piece_counts.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram([*vocabulary, ("<unk>", vocabulary[-1][1])], len(vocabulary), False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    count = piece_counts._text_counter(tokenizer_file("piece_bpe_32k.model"))
    assert [count(t or "")[0] for t in texts] == [len(tokenizer.encode(t or "").ids) for t in texts]


def test_closest_match_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(500):
        item, text = (rng.choices(range(4), k=rng.randint(low, 12)) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        assert closest_match(item, text) == (min(row), row.index(min(row)))


def test_items_are_found_within_the_error_budget(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    held = ["x y " + item.upper().replace(" ", ",  ") + " z", item.replace("gamma", "other").replace("eta theta", "theta"), item[: len(item) // 2], None, ""]
    rows = find_items(documents(spark, held), spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"], r["first_word"], r["last_word"]) for r in rows) == [(0, 1, 0, 2, 11), (1, 1, 2, 0, 8)]


def fewest_edits(item, text):
    """The edit distance in words between an item and the closest run of a text."""
    best = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        row = [i]
        for j, other in enumerate(text, 1):
            row.append(min(best[j - 1] + (word != other), best[j] + 1, row[-1] + 1))
        best = row
    return min(best)


def test_items_found_equal_plain_edit_distances(spark):
    rng = random.Random(8)
    items = [rng.choices("abcdefghijklmnop", k=rng.randint(3, 25)) for _ in range(30)]
    texts = []
    for _ in range(150):
        item = list(rng.choice(items))
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(item) + 1)
            item[at : at + rng.randint(0, 1)] = rng.choices("abcdefghijklmnop", k=rng.randint(0, 1))
        # Half of the matches stand at the start of their text, some of them cut off there.
        texts.append(rng.choices("abcdefgh", k=rng.choice((0, 0, 3, 20))) + item[rng.choice((0, 0, 1)) :] + rng.choices("abcdefgh", k=rng.randint(0, 9)))
    rows = find_items(documents(spark, [" ".join(t) for t in texts]).repartition(40), spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()
    expected = {(d, i): e for d, text in enumerate(texts) for i, item in enumerate(items) if (e := fewest_edits(item, text)) <= int(0.2 * len(item))}
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in rows} == expected


def test_every_licence_rule_is_recognised_in_order(spark):
    held = [". ".join(SENTENCES[i] for i in ids).replace(" the ", "\n# the ") + "." for _, ids in RULES]
    found = {r["doc_id"]: r["licence"] for r in find_licences(documents(spark, [*held, ". ".join(SENTENCES[i] for i in (3, 2, 1)), None, ""])).collect()}
    assert found == {i: name for i, (name, _) in enumerate(RULES)}


def test_licences_side_by_side_are_told_apart(spark):
    rules = dict(RULES)
    text = lambda *names: ". ".join(SENTENCES[i] for name in names for i in [ids for n, ids in RULES if n == name and len(ids) > 1][0]) + "."
    pairs = [("GPL-2.0-or-later", "LGPL-3.0-or-later"), ("BSD-2-Clause", "BSD-3-Clause"), ("BSD-3-Clause", "BSD-2-Clause"), ("BSD-3-Clause",), ("MIT", "BSD-2-Clause")]
    assert all(name in rules for pair in pairs for name in pair)
    found = {}
    for r in find_licences(documents(spark, [text(*pair) for pair in pairs])).collect():
        found.setdefault(r["doc_id"], set()).add(r["licence"])
    assert found == {i: set(pair) for i, pair in enumerate(pairs)}


def test_licences_are_recognised_in_notices_and_titles(spark):
    held = {
        "This project is released under the MIT License.": {"MIT"},
        "You may use it under the terms of the GNU Lesser General Public License, version 2.1 or later.": {"LGPL-2.1-or-later"},
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": {"GPL-2.0"},
        "The crate is dual licensed under the Apache License 2.0 or the MIT license, as you like.": {"Apache-2.0", "MIT"},
        "All photos are shared under a Creative Commons Attribution-ShareAlike 4.0 licence.": {"CC-BY-SA-4.0"},
        "  GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n Copyright": {"AGPL-3.0"},
        "The data is dedicated under CC0 1.0.": {"CC0-1.0"},
        "She studied under an MIT-trained teacher and got no license.": None,
        "He admitted under oath that the license had expired.": None,
    }
    found = {}
    for r in find_licences(documents(spark, list(held))).collect():
        found.setdefault(r["doc_id"], set()).add(r["licence"])
    assert found == {i: names for i, names in enumerate(held.values()) if names}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(300, 8)).tolist(), *[[1.0] * 8] * 40]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4), (1004, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, "vec_id", "embedding", 5).orderBy("query_id", "rank").collect()
    for query in range(0, 340, 20):
        scores = [(-float(np.dot(vectors[query], v)), i) for i, v in enumerate(vectors) if i != query]
        expected = [i for _, i in sorted((round(s, 9), i) for s, i in scores)[:5]]
        assert [r["vec_id"] for r in found if r["query_id"] == query] == expected


def test_disguised_words_are_restored():
    counts = {}
    for word in ["stupid", "people", "idiot", "loser", "letter"] * 20:
        for i in range(len(word) + 1):
            counts[f"  {word} "[i : i + 3]] = counts.get(f"  {word} "[i : i + 3], 0) + 1
    letters = toxicity.LetterModel(counts)
    model = toxicity.ToxicityModel({"stupid": 0.99}, letters)
    assert [toxicity.restore(w, letters) for w in ("$tup1d", "stuuuupid", "1d10t", "l0s3r", "letter")] == ["stupid", "stupid", "idiot", "loser", "letter"]
    assert all(model.score(t) > 0.9 for t in ("You STUPID!", "so s t u p i d", "s.t.u.p.i.d", "st.u.pid"))
    assert all(model.score(t) < 0.1 for t in (None, "", "a letter to people", "1 2 3 4 5"))


def test_spaced_out_words_next_to_each_other_are_told_apart():
    words = {"you": 50, "stupid": 9, "fool": 5, "a": 90, "astute": 3}
    counts = {}
    for word in words:
        for i in range(len(word) + 1):
            counts[f"  {word} "[i : i + 3]] = counts.get(f"  {word} "[i : i + 3], 0) + words[word]
    model = toxicity.ToxicityModel({"stupid": 0.99}, toxicity.LetterModel(counts, words))
    held = ["a s t u p i d", "you said y o u s t u p i d f o o l", "y o u $ t u p 1 d", "y o u f o o l " * 5 + "s t u p i d"]
    assert all(model.score(t) > 0.9 for t in held)
    assert all(model.score(t) < 0.1 for t in ("a s t u t e", "y o u f o o l"))


def test_toxic_words_within_long_and_joined_strings():
    counts: dict[str, int] = {}
    for word in ("stupid", "people", "you", "idea"):
        for i in range(len(word) + 1):
            counts[f"  {word} "[i : i + 3]] = counts.get(f"  {word} "[i : i + 3], 0) + 5
    model = toxicity.ToxicityModel({"stupid": 0.99}, toxicity.LetterModel(counts))
    toxic = ["st" + "u" * 50 + "pid", "you,stupid", "stupid/people", "idea_stupid", "(you…stupid!)", "x" * 50 + "/" + "stupid", "https://a.b/$tup1d?you"]
    assert [t for t in toxic if model.score(t) < 0.7] == []
    assert [t for t in ("you,people", "x" * 5000, "idea/" * 500, "---") if model.score(t) >= 0.7] == []


def test_toxicity_counts_every_labelled_document(spark):
    # Made-up words, each in seven of 12,600 toxic texts: leaving out any text would leave its word untold.
    texts = spark.range(12_600).selectExpr("id as doc_id", "concat_ws(' ', concat('zork', id div 7), id || 'a', id || 'b', id || 'c', id || 'd') as text")
    model = toxicity.fit_toxicity(texts, texts.selectExpr("doc_id", "1 as toxic"))
    assert {f"zork{i}" for i in range(1800)} <= model.evidence.keys()
    assert model.evidence["zork0"] == pytest.approx(7 / 13)


def test_toxicity_and_quality_hold_on_unseen_documents(spark, smallest):
    tables = smallest.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    for query, label in ((toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")):
        unseen = query(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
        right = unseen["predicted"] == unseen[label]
        assert right.mean() > 0.97
        assert unseen["score"].between(0, 1).all()


def test_line_features_do_not_depend_on_control_characters_in_other_texts():
    # Made up for the test: control characters within a word and as a word of their own.
    features = lambda texts: quality.line_features(*next(text_chunks(pa.array(texts)))[1:])[0]
    alone = features(["buy buy buy now now now"])
    assert alone[0, 6] == pytest.approx(4 / 6)
    assert (features(["buy buy buy now now now", "a\x01b \x02 c\x00d"])[0] == alone[0]).all()
    assert features(["one", "one one"])[:, 6].tolist() == [0, 0.5]


def test_quality_of_texts_without_lines_is_the_usual_one(spark):
    model = quality.QualityModel(np.zeros(28), 0.0, 0.8)
    assert [r["score"] for r in quality.score_quality(documents(spark, [None, "", " \n "]), model).collect()] == [0.8] * 3


def test_language_model_counts_and_prefers_known_text(spark):
    texts = ["the cat sat on the mat"] * 30 + ["The cat", "zq xj kw", None, ""]
    rows = sorted(language_model.score_texts(documents(spark, texts), F.col("doc_id") < 30).collect())
    counts = {b"the": 60, b"cat": 30, b"sat": 30, b"on": 30, b"mat": 30, b"\n": 30}
    for row, text in zip(rows, texts):
        tokens = [*words_of(text), b"\n"]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), 210)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts.get(t, 0) + 0.1) / (210 + 0.7)) for t in tokens))
    assert rows[30]["score"] > rows[31]["score"]


def test_language_model_prefers_words_in_their_usual_order(spark):
    texts = ["the cat sat on the mat", "a dog ran to a door"] * 10 + ["the cat sat on the mat", "mat the on sat the cat", "the cat", "the dog"]
    rows = sorted(language_model.score_texts(documents(spark, texts), F.col("doc_id") < 20).collect())
    fluent, shuffled, usual, unusual = (r["score"] for r in rows[20:])
    assert fluent > shuffled + 3 and usual > unusual
    assert rows[20]["base_score"] == pytest.approx(rows[21]["base_score"])


def test_language_model_chances_of_the_next_word_stay_below_one(spark):
    texts = ["a b", "a c", "a b", "b a"] + [f"a {w}" for w in ("a", "b", "c", "d", "ab", "")]
    rows = sorted(language_model.score_texts(documents(spark, texts), F.col("doc_id") < 4).collect())
    # From "a", then each of these words or the end; what follows a word only lowers the sum.
    assert 0 < sum(10 ** r["score"] for r in rows[4:]) < 1


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).isEmpty()
    assert pack_documents(none, tokenizer_file("byte_bpe_50k.json")).isEmpty()
    assert language_model.score_texts(none, F.lit(True)).isEmpty()
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True), "vec_id", "embedding").isEmpty()
    assert find_items(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
