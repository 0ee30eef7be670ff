"""Ranked search, common lines and hard negatives against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.llm.hard_negatives import PackedProducts, mine_hard_negatives
from moodlens.llm.leaders import Leaders
from moodlens.llm.line_dedup import remove_repeated_lines
from moodlens.llm.search import SharedSums, search

DOCS = "doc_id long, text string, rank string, score string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("", "X", "é", "9", "ü")]
    texts = [" ".join(rng.choices(words, weights=range(1, 41), k=rng.randrange(1, 60))) for _ in range(n)]
    return [None, "", "?!\n", " ".join(rng.choices(words, k=20_000)), "ÄÖ a-b A_b", *texts, *texts[:10]]


def best_documents(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_all = len(counts), sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    asked = defaultdict(set)
    for item, text, *_ in items:
        asked[item].update(terms(text))
    out = set()
    for item, words in asked.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_all
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                                * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w]), i))
        out.update((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0])[:k], 1))
    return out


@pytest.mark.parametrize("block", [3, 500])
def test_search_matches_brute_force(spark, block):
    docs = [(i, t, "clash", "clash") for i, t in enumerate(made_up_texts(1, 300))]
    items = [(i, t, 0) for i, t in enumerate(made_up_texts(2, 12))] + [(7, "a b zz", 0), (None, "aX", 0)]
    asked = spark.createDataFrame(items, "item_id long, text string, doc_id long")
    got = search(spark.createDataFrame(docs, DOCS), asked, k=20, block=block).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == best_documents(docs, items, 20)


def test_search_of_empty_tables(spark):
    docs, asked = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs, asked).count() == 0
    assert search(docs, asked.filter("false")).columns == ["item_id", "rank", "doc_id", "score"]


def test_documents_without_an_id_are_found_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (6, "c")], "doc_id long, text string")
    got = search(docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).collect()
    assert [r.doc_id for r in got] == [5, None]


def test_shared_sums_add_every_word_once():
    rng = random.Random(3)
    queries = [np.array(sorted(rng.sample(range(200), rng.randrange(0, 150)))) for _ in range(40)]
    queries.append(queries[0])
    sums = SharedSums([q.astype(np.int64) for q in queries], 200)
    word = np.arange(200)
    got = sums.scores(word, np.zeros(200, np.int64), word * word, 1)[:, 0]
    assert got.tolist() == [int((q * q).sum()) for q in queries]
    assert sum(len(r) for r in sums.rest) + sum(len(a) for a, _ in sums.steps) < sum(map(len, queries)) / 2


def test_leaders_keep_the_best_of_each_group():
    rng = np.random.default_rng(4)
    group, score, entry = rng.integers(0, 5, 20_000), rng.integers(0, 300, 20_000), np.arange(20_000)[::-1]
    best = Leaders(6, 7)
    best._most = 100
    for part in np.array_split(np.arange(20_000), 50):
        best.offer(group[part], score[part], entry[part])
    want = [(g, -s, e) for g in range(5) for s, e in sorted(zip(-score[group == g], entry[group == g]))[:7]]
    assert list(zip(*(a.tolist() for a in best.best()))) == want


def without_common_lines(texts: list[str | None], least: int) -> list[tuple]:
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("deliveries", [0, 1, 7])
def test_common_lines_match_brute_force(spark, deliveries):
    rng = random.Random(5)
    lines = [f"line {k}" for k in range(60)] + ["", " ", "\tMENU\r", "menu", "É", "é", "\x0bHome \x0c"]
    texts = [None, "", "\n\n", "menu", "menu\nmenu", "\n".join(rng.choices(lines, k=20_000))]
    texts += ["\n".join(rng.choices(lines, weights=range(len(lines)), k=rng.randrange(1, 6))) for _ in range(200)]
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    parts = [docs.filter(F.coalesce("doc_id", F.lit(0)) % deliveries == k) for k in range(deliveries)]
    got = remove_repeated_lines(docs, parts).collect()
    assert Counter(map(tuple, got)) == Counter((i, *w) for (i, *_), w in zip(rows, without_common_lines(texts, 10)))


def test_repeated_rows_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 10 + [(1, "c\na")], "doc_id long, text string")
    assert Counter(r.kept for r in remove_repeated_lines(docs).collect()) == {"": 10, "c": 1}
    assert remove_repeated_lines(docs.filter("false")).count() == 0


@pytest.mark.parametrize("reach, dims", [(1, 3), (146, 64), (4000, 64), (1 << 24, 64), (1 << 29, 5), (0, 4)])
def test_packed_products_are_exact(reach, dims):
    rng = np.random.default_rng(6)
    anchors, rows = (rng.integers(-reach, reach + 1, (n, dims)).astype(float) for n in (7, 23))
    products = PackedProducts(anchors, reach)
    assert (products(rows) == anchors.astype(np.int64) @ rows.astype(np.int64).T).all()
    assert products.fields > 1 or reach > 1000


def hard_negatives(rows: list[tuple]) -> Counter:
    usable = [(i, [math.floor(256 * x) for x in v], g) for i, v, g, *_ in rows
              if g is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for i, v, g in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, h) for j, w, h in usable)
        for p, j in [(-s, j) for s, j, h in scored if h == g and j != i][:5]:
            fits = [(-s, n) for s, n, h in scored if h != g and 30 * p <= -100 * s <= 90 * p][:10]
            out.update((i, j, rank, n, p, s) for rank, (s, n) in enumerate(fits, 1))
    return out


@pytest.mark.parametrize("block", [4, 4096])
def test_hard_negatives_match_brute_force(spark, block):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 0.1) for _ in range(16)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in centres[i % 4]], i % 5 % 4, "clash") for i in range(300)]
    rows += [(300, rows[1][1], 1, ""), (301, rows[1][1], 2, ""), (310, None, 1, ""), (320, rows[2][1], None, ""),
             (330, [0.1, None] * 8, 1, ""), (340, [float("nan")] * 16, 1, ""), (350, [float("inf")] * 16, 1, ""),
             (360, [0.0] * 16, 1, ""), (370, [0.2], 1, ""), (380, [], 2, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string")
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block=block).collect()
    assert Counter(map(tuple, got)) == hard_negatives(rows)
    assert mine_hard_negatives(table.filter("false"), F.lit(True)).count() == 0
