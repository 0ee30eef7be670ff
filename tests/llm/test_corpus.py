"""Corpus operators against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from moodlens.llm import suffix_dedup
from moodlens.llm.decontamination import benchmark_passages
from moodlens.llm.encoding import WORD_PIECES, WordCache, load_tokenizer
from moodlens.llm.importance import resample
from moodlens.llm.near_duplicates import bands, near_duplicates, shingle_sets
from moodlens.llm.packing import Plan, pack_documents
from moodlens.llm.pii import find_personal_data, listed, redact
from moodlens.llm.quality_rules import apply_quality_rules
from moodlens.llm.sharding import shard_documents
from moodlens.llm.suffix_dedup import remove_repeated_passages
from moodlens.llm.token_counts import count_in_windows, count_tokens
from moodlens.llm.toxicity import with_toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, size string, slot string"
WORDS = [a + b for a in "bdfklmnprst" for b in ("a", "e", "io", "uth", "É", "ß")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def build() -> list[tuple]:
    """Made-up documents: copies, near copies, nulls, empty and long texts, repeated rows."""
    rng = random.Random(7)
    base = [sentence(rng, n) for n in (3, 40, 120, 300, 300, 700)]
    rows = [(i, t) for i, t in enumerate(base)]
    for k in range(40):
        words = base[3].split()
        words[rng.randrange(300)] = f"x{k}"
        rows.append((100 + k, " ".join(words)))
    rows += [(200 + k, base[4]) for k in range(30)]
    rows += [(300, None), (301, ""), (302, " \n\t "), (303, sentence(rng, 30_000)), (304, base[2] + "\n" + base[5])]
    rows += [(305, "same row")] * 3
    return [(i, t, "clash", "clash") for i, t in rows]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return build()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_near_equal_and_gapless(spark, docs, rows):
    got = shard_documents(docs, shards=4).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(r["size"] for r in got) == sum(len((t or "").encode()) + 1 for _, t, *_ in rows)
    assert shard_documents(empty(spark)).count() == 0


def shingles(text: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_match_all_pairs(spark, docs, rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
               for r in got)
    assert near_duplicates(empty(spark)).count() == 0


@pytest.mark.parametrize("n", [8, 9, 10])
def test_short_texts_share_a_bucket_with_their_near_copies(n):
    texts = [[f"w{k}x{j}" for j in range(n)] for k in range(2000)]
    whole, cut = (shingle_sets(pd.Series([" ".join(t[:m]) for t in texts])) for m in (n, n - 1))
    assert all(np.intersect1d(bands(a), bands(b)).size for a, b in zip(whole, cut))


def test_near_copies_of_one_template_are_paired(spark):
    """Similarity is 0.76 within a pair and 0.74 between pairs, so most buckets hold many pairs."""
    run = lambda name, n: [f"{name}x{k}" for k in range(n)]
    texts = [(i, " ".join(run("t", 254) + run(f"p{i // 2}", 5) + run(f"u{i}", 40))) for i in range(200)]
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(200)}


@pytest.mark.parametrize("shard_bytes", [suffix_dedup.SHARD_BYTES, 500])
def test_repeated_passages_match_brute_force(spark, docs, rows, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    seen = Counter(raw[k:k + 200] for _, t, *_ in rows for raw in [(t or "").encode()] for k in range(len(raw) - 199))
    want = {}
    for i, t, *_ in rows:
        raw = (t or "").encode()
        gone = set()
        for k in range(len(raw) - 199):
            if seen[raw[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        want[i] = (len(raw), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    got = remove_repeated_passages(docs).collect()
    assert len(got) == len(rows) and all(tuple(r[1:]) == want[r.doc_id] for r in got)
    assert remove_repeated_passages(empty(spark)).count() == 0


def test_a_line_in_very_many_texts_is_not_left_to_one_task(spark, monkeypatch):
    """A common line with other text around it, of which two texts share more."""
    most, common = 10_000, suffix_dedup._common

    def watched(frames):
        frames = list(frames)
        for _, pieces in pd.concat(frames).groupby("anchor") if frames else ():
            assert pieces["raw"].str.len().sum() <= most
        yield from common(iter(frames))

    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", most)
    monkeypatch.setattr(suffix_dedup, "_common", watched)
    rng = random.Random(8)
    line = sentence(rng, 45)
    assert 150 < len(line.encode()) < 199
    texts = [(i, f"{sentence(rng, 60)} {line} {sentence(rng, 60)}") for i in range(1000)]
    shared = f"{line} {sentence(rng, 40)}"
    texts += [(5000 + k, f"{sentence(rng, 60)} {shared} {sentence(rng, 60)}") for k in range(2)]
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert min(got[5000], got[5001]) >= len(shared.encode()) and not any(got[i] for i in range(1000))


def test_benchmark_passages(spark, docs, rows):
    text = rows[2][1].split()
    items = [(1, " ".join(text[10:40])), (2, None), (3, "!?"), (4, "Same  row"), (5, sentence(random.Random(1), 20))]
    got = {r.doc_id: r for r in benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (got[2].n_hit, got[2].n_items, got[2].contaminated) == (30, 1, True)
    assert got[304].n_hit == 30 and not got[304].contaminated
    assert got[305].n_hit == 2 and got[300].n_words == 0 and got[1].n_hit == 0
    assert got[1].items_sha256 == hashlib.sha256(b"").hexdigest()
    assert benchmark_passages(empty(spark), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_personal_data_is_found_and_redacted(spark):
    # Invented contact data.
    texts = [(1, "mail a.b@c.example.org now"), (2, "+1 (269) 555-3296 x 4.5.6.7 y 4.5.6.777"), (3, None), (4, "")]
    found = find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.select(
        "doc_id", listed(F.col("pii.exact")).alias("exact"), redact(F.col("text"), F.col("pii.exact")).alias("clean")).collect()}
    assert got[1].exact == "email:5:22" and got[1].clean == "mail [EMAIL] now"
    assert got[2].exact == "ip:20:27,phone:0:17" and got[2].clean == "[PHONE] x [IP] y 4.5.6.777"
    assert got[3].exact == got[4].exact == "" and got[3].clean is None


@pytest.mark.parametrize("others", [0, 200])
def test_local_numbers_and_written_out_addresses_are_redacted(spark, others):
    # Invented contact data; the other texts give the trees something to learn.
    texts = [(1, "please call 030 555 0134 today"), (2, "mail jane (at) example.org or joe [at] example [dot] org now"),
             (3, "on 2024-05-17 we met (at) noon")]
    texts += [(10 + k, f"ring +1 269 555 {1000 + k} or see 12 34 {10 + k % 80} there") for k in range(others)]
    found = find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).filter("doc_id < 10")
    got = {r.doc_id: r.clean for r in found.select("doc_id", redact(F.col("text"), F.col("pii.all")).alias("clean")).collect()}
    assert got == {1: "please call [PHONE] today", 2: "mail [EMAIL] or [EMAIL] now", 3: texts[2][1]}


def test_packing_round_trip(spark, docs, rows):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    want = Counter()
    for i, t, *_ in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        want.update((i, k, a, len(ids[a:a + 2048]), zlib.crc32(array("I", ids[a:a + 2048]).tobytes()))
                    for k, a in enumerate(range(0, len(ids), 2048)))
    got = pack_documents(docs).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, [*parts[1:], (sum(n for _, n in parts), 0)]))
        assert sum(n for _, n in parts) <= 2048
    assert pack_documents(empty(spark)).count() == 0


def test_plan_is_near_the_lower_bound():
    rng = random.Random(3)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    assert Plan(counts, 2048).n_sequences <= 1.01 * sum(k * n for k, n in counts.items()) / 2048 + 1


def test_token_counts_equal_the_tokenizer(spark, docs, rows):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    size = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    got = count_tokens(docs).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    assert all(r.n_tokens == size(texts[r.doc_id]) for r in got)
    odd = " a  b \n\n c <|endoftext|> don't " * 50
    assert all(count_in_windows(tokenizer, odd, w, o) == size(odd) for w, o in ((20, 3), (100, 10)))


@pytest.mark.parametrize("others", ["", "。", " 。", "<|endoftext|>"])
def test_windows_over_texts_without_spaces(others):
    tokenizer, rng = load_tokenizer("byte_bpe_50k.json"), random.Random(4)
    text = "".join(chr(rng.randrange(0x4E00, 0x4F00)) + (others if rng.random() < 0.01 else "") for _ in range(20_000))
    assert count_in_windows(tokenizer, text, 500, 50) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_quality_rules(spark, docs):
    extra = spark.createDataFrame([(900, "la la la " * 40, "", ""), (901, "a b\n" * 3 + "c #", "", "")], SCHEMA)
    got = {r.doc_id: r for r in apply_quality_rules(docs.union(extra)).collect()}
    assert (got[900].n_words, got[900].n_repeat_words, got[900].base_failed) == (120, 120, True)
    assert (got[901].n_dup_lines, got[901].n_symbols, got[901].word_chars) == (2, 1, 8)
    assert got[3].kept and not got[300].kept and got[300].n_words == 0


def test_repetition_alone_rejects_a_text(spark):
    words = [f"w{k}" for k in range(1000)]
    block, other = " ".join(words[:45]), [" ".join(words[a:a + 55]) for a in range(45, 595, 55)]
    lines = [" ".join(words[a:a + 20]) for a in range(0, 200, 20)] + ["a b", "c d"] * 5
    texts = [(1, " ".join(f"{block} {o}" for o in other)), (2, " ".join([block, *other])), (3, "\n".join(lines))]
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert not any(r.base_failed or r.n_symbols for r in got.values())
    assert got[1].repeated_lines == 0 and got[3].repeated_chars_5 < 0.1
    assert [got[i].kept for i in (1, 2, 3)] == [False, True, False]


def covered(words: list[str], n: int, later_only: bool) -> list[bool]:
    """Which words lie in a run of ``n`` that occurs again, or that occurred before."""
    runs = [tuple(words[k:k + n]) for k in range(len(words) - n + 1)]
    total, seen, hit = Counter(runs), set(), [False] * len(words)
    for k, run in enumerate(runs):
        if run in seen or not later_only and total[run] > 1:
            hit[k:k + n] = [True] * n
        seen.add(run)
    return hit


def test_repetition_matches_brute_force(spark, rows):
    rng = random.Random(9)
    texts = [t for _, t, *_ in rows if len(t or "") < 5000][:60]
    for k in range(120):  # lines and runs that repeat to different degrees
        some = [sentence(rng, rng.randrange(1, 15)) for _ in range(rng.randrange(1, 12))]
        texts.append("\n".join(rng.choices([*some, "", " # é$ "], k=rng.randrange(1, 40))))
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    decisions = set()
    for i, text in enumerate(texts):
        words, r = re.findall(r"[^\x20\x09-\x0D]+", text or ""), got[i]
        n, chars = len(words), sum(map(len, words))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        again = [line for k, line in enumerate(lines) if line in lines[:k]]
        repeated = sum(covered(words, 3, False))
        assert tuple(r)[1:6] == (n, chars, len(re.findall(r"[#*$%&|<>]", text or "")), len(again), repeated)
        assert r.base_failed == (n < 50 or 2 * repeated > n)
        good = len(again) <= 0.35 * len(lines) and sum(map(len, again)) <= 0.2 * sum(map(len, lines))
        for k, most in ((5, 0.15), (7, 0.13), (10, 0.1)):
            inside = sum(len(w) for w, hit in zip(words, covered(words, k, True)) if hit)
            assert r[f"repeated_chars_{k}"] == pytest.approx(inside / max(chars, 1))
            good &= inside <= most * chars
        assert r.kept == (good and not r.base_failed)
        decisions.add((r.base_failed, r.kept))
    assert decisions == {(True, False), (False, True), (False, False)}
    assert apply_quality_rules(empty(spark)).count() == 0


def test_symbols_do_not_reject_a_text(spark):
    text = " ".join(f"w{k} #" if k % 3 else f"w{k}" for k in range(100))
    assert apply_quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().kept


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    toxic = {i: i % 5 == 0 for i in range(900)}
    rows = [(i, sentence(rng, 60) + (f" zorkish{i % 3} blargs" if bad else "")) for i, bad in toxic.items()]  # made-up insults
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in toxic.items()], "doc_id long, toxic int")
    got = with_toxicity(spark.createDataFrame([*rows, (-1, None)], "doc_id long, text string"), labels).collect()
    assert sum(r.held_out for r in got) > 200
    assert all(r.predicted == toxic.get(r.doc_id, False) for r in got)


def test_resampling_prefers_the_target(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 80) if i % 2 else "junk ## " * 80) for i in range(400)] + [(999, None)]
    target = spark.createDataFrame([(i,) for i in range(1, 200, 2)], "doc_id long")
    kept = [r.doc_id for r in resample(spark.createDataFrame(rows, "doc_id long, text string"), target, 0.5).filter("kept").collect()]
    assert len(kept) == 200 and sum(i % 2 for i in kept) >= 198


def test_frequent_words_are_encoded_once():
    seen = []

    def encode(pieces):
        seen.extend(pieces)
        return [piece.encode() for piece in pieces]

    known = WordCache(WORD_PIECES, encode, b"".join, most=10)
    for k in range(0, 100, 5):
        words = ["often", "often,", *(f"rare{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(k, k + 5))]
        known.learn(words)
        assert [known[word] for word in words] == [word.encode() for word in words]
    assert seen.count("often") == 1 and len(seen) == 102 and len(known) < 20
