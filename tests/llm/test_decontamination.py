"""Benchmark passages against a plain search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from moodlens.llm.decontamination import benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> tuple[str, ...]:
    return tuple(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_search(docs: list[tuple], items: list[tuple]) -> Counter:
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12)) if w else ():
            windows[w[k:k + 13]].add(str(item))
    lengths = {len(w) for w in windows}
    out = Counter()
    for i, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if w[k:k + n] in windows:
                    hit.update(range(k, k + n))
                    found |= windows[w[k:k + n]]
        ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[i, len(w), len(hit), len(found), ids, bool(hit) and 20 * len(hit) >= len(w)] += 1
    return out


def test_passages_match_a_plain_search(spark):
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choices(["alpha", "Bravo", "chär", "d9", "echo"] + [f"w{k}" for k in range(60)], k=n))
    items = [(k, some(rng.choice([2, 5, 12, 13, 14, 40]))) for k in range(40)] + [(90, None), (91, "?!"), (92, ""), (3, some(20))]
    items += [(93, items[5][1]), (94, items[5][1].upper())]
    docs = []
    for k in range(150):
        parts = [some(rng.randrange(0, 80))]
        for _ in range(rng.randrange(3)):
            w = (rng.choice(items)[1] or "").split()
            a = rng.randrange(len(w) + 1)
            parts += [" -- ".join(w[a:]), "\n" + " ".join(w), some(rng.randrange(0, 300))]
        docs.append((k, " ".join(parts), "clash"))
    docs += [(200, None, ""), (201, "", ""), (202, ";;", ""), docs[0], docs[0], (None, docs[1][1], ""), (203, some(30_000), "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, items string")
    got = benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, got.collect())) == plain_search(docs, items)
    assert benchmark_passages(table, spark.createDataFrame(items[40:43], "item_id long, text string")).filter("n_hit > 0 or n_items > 0").count() == 0


def test_items_that_share_a_template(spark):
    template = " ".join(f"t{k}" for k in range(60))
    items = spark.createDataFrame([(k, f"{template} own{k}") for k in range(1000)], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"intro{k} {template} outro") for k in range(200)], "doc_id long, text string")
    got = {tuple(r)[1:4] for r in benchmark_passages(docs, items).collect()}
    assert got == {(62, 60, 1000)}
