"""Vector clusters, spelling variants and web archives against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpunct.llm import spelling_variants as variants
from railpunct.llm.centroid_clusters import cluster_vectors
from railpunct.llm.web_archives import read_archives, write_archives


def plain_clusters(vectors, clusters, rounds):
    whole = {i: np.floor(np.array(v, float) * 64).astype(int) for i, v in vectors}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]
    for last in [False] * rounds + [True]:
        distance = {i: [int(((v - c) ** 2).sum()) for c in centroids] for i, v in whole.items()}
        nearest = {i: d.index(min(d)) for i, d in distance.items()}
        if last:
            names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
            return {i: (k, distance[i][k], names[k]) for i, k in nearest.items()}
        for k in set(nearest.values()):
            members = [whole[i] for i in whole if nearest[i] == k]
            centroids[k] = sum(members) // len(members)


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_clusters_equal_a_plain_version(spark, spread):
    rng = random.Random(3)
    # Made up: some far components, vectors that repeat, and ties between equal centroids.
    vectors = [[rng.gauss(0, spread) * (50 if rng.random() < 0.02 else 1) for _ in range(4)] for _ in range(300)]
    vectors = list(enumerate(vectors + vectors[:40] + [[0.0] * 4] * 30))
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [1.0] * 3), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    rows = spark.createDataFrame([(i, v, 7, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster int, cells string")
    found = {r["id"]: r for r in cluster_vectors(rows, "vec_id", "embedding", dims=4, clusters=5).collect()}
    expected = plain_clusters(vectors, 5, 3)
    assert {i: (r["cluster"], r["distance"], r["centroid_sha256"]) for i, r in found.items()} == expected
    total = Counter()
    for k, distance, _ in expected.values():
        total[k] += distance
    assert all(r["cluster_inertia"] == total[r["cluster"]] and r["inertia"] == sum(total.values()) for r in found.values())


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 2.0])], "vec_id long, embedding array<float>")
    assert sorted((r["id"], r["distance"]) for r in cluster_vectors(rows, "vec_id", "embedding", dims=2).collect()) == [(1, 0), (2, 0)]
    assert cluster_vectors(rows.limit(0), "vec_id", "embedding", dims=2).count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
    root = lambda w: root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("part_words", [20_000, 3])
def test_variants_equal_all_pairs(spark, part_words):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(700)}
    # Made up: words of one repeated letter, and long ones that differ at either end or in the middle.
    words |= {"a" * n for n in range(1, 12)} | {"b" * i + c + "b" * (299 - i) for i in (0, 1, 150, 299) for c in ("", "a", "ab")}
    counts = {w: 5 ** rng.randint(1, 7) for w in words}
    rows = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 3, 1)], "word string, n int, m int")
    found = {r["word"]: tuple(r)[1:] for r in variants.spelling_variants(rows, part_words).collect()}
    assert found == plain_variants(counts)


def test_words_of_texts_with_slips(spark):
    rng = random.Random(6)
    stock = ["".join(rng.choices("abcdeÉé", k=rng.randint(4, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(stock, k=200)) + "—Über×mäßig日本ABCDEF_ghijkl" for _ in range(60)] + [None, "", "x" * 5000]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    rows = spark.createDataFrame([(i, t, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r["word"]: r["n"] for r in variants.vocabulary(rows).collect()}
    assert found == {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert variants.spelling_variants(variants.vocabulary(rows.limit(0))).count() == 0


def page_rows():
    # Made up: pages that share a payload, short ones that do too, and odd values.
    long, short = "<p>é</p>\r\n\r\n" * 200, "WARC/1.1\r\n\r\n"
    rows = [(i, f"http://example.org/{i}", f"<p>{i}</p>" * (i % 50), "x") for i in range(300)]
    rows += [(i, "http://example.org/a b\r\nX: y", long, "x") for i in (400, 407, 403)] + [(i, None, short, "x") for i in (500, 501)]
    return rows + [(600, "http://example.org/", None, None), (601, None, "", None), (None, None, "no id", None), (7, "http://example.org/7", "<p>7</p>" * 7, "x")]


def test_archives_round_trip(spark, scratch):
    rows = page_rows()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    manifest = write_archives(pages, f"{scratch}/one", "2026-01-01T00:00:00Z", file_bytes=3000, least_shards=4)
    found = read_archives(spark, f"{scratch}/one").collect()
    payload = lambda html: (html or "").encode()
    largest = {p: max(i for i, _, h, _ in rows if i is not None and payload(h) == p) for p in {payload(r[2]) for r in rows if len(payload(r[2])) >= 1000}}
    expected = []
    for i, _, html, _ in rows:
        response = largest.get(payload(html), i)
        kept = response == i
        expected.append((i, "response" if kept else "revisit", None if kept else response, len(payload(html)), hashlib.sha1(payload(html)).hexdigest(), payload(html) if kept else None))
    key = lambda r: (str(r[0]), r[4])
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"]) if r["payload"] != b"" else b"") for r in found), key=key) == sorted(expected, key=key)
    files = manifest.orderBy("file").collect()
    assert len(files) > 4 and sum(f["records"] for f in files) == len(rows)
    assert {r["url"] for r in found if r["page_id"] == 400} == {"http://example.org/a%20b%0D%0AX:%20y"}


def test_archives_do_not_depend_on_partitions(spark, scratch):
    pages = spark.createDataFrame(page_rows(), "page_id long, url string, html string, digest string")
    one = write_archives(pages, f"{scratch}/one", "2026-01-01T00:00:00Z", file_bytes=3000, least_shards=4)
    two = write_archives(pages.repartition(7, F.rand(1)), f"{scratch}/two", "2026-01-01T00:00:00Z", file_bytes=3000, least_shards=4)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, two.collect()), key=str)


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/none", "2026-01-01T00:00:00Z")
    assert read_archives(spark, f"{scratch}/none").count() == 0
