"""Personal data against plain regular expressions, on made-up contact data."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from moodlens.llm.columns import running
from moodlens.llm.pii import find_personal_data, listed, redact, train_selector

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str | None) -> str:
    valid = {"email": lambda v, d: True, "ip": lambda v, d: all(int(x) <= 255 for x in v.split(".")),
             "card": lambda v, d: 13 <= len(d) <= 19 and luhn(d), "phone": lambda v, d: 9 <= len(d) <= 15}
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, rule in RULES.items() for m in re.finditer(rule, text or "")
                    if valid[kind](m[0], re.sub("[^0-9]", "", m[0])))


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(1)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    parts = [lambda: f"a{digits(1)}.b@c-d.example", lambda: "4111 1111 1111 1111", lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
             lambda: ".".join(str(rng.randrange(300)) for _ in range(4)), lambda: digits(rng.randrange(1, 20)), lambda: "word é 😀",
             lambda: "@", lambda: "+", lambda: "4111-1111-1111-1111", lambda: "\n", lambda: "call 030 555 0134"]
    texts = [rng.choice(["", " ", "-"]).join(rng.choice(parts)() for _ in range(rng.randrange(1, 25))) for _ in range(n)]
    return [None, "", *texts, *texts[:5], " ".join(rng.choice(parts)() for _ in range(5000))]


def test_base_rules_match_plain_expressions(spark):
    texts = list(enumerate(made_up_texts(400)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, begin string")
    got = find_personal_data(docs).select("doc_id", "begin", listed(F.col("pii.exact")).alias("exact"), F.col("pii.all").alias("all")).collect()
    assert {r.doc_id: r.exact for r in got} == {i: base_spans(t) for i, t in texts}
    for r in got:
        base = set(filter(None, r.exact.split(",")))
        spans = [(f"{s.kind}:{s.begin}:{s.end}", s.begin, s.end) for s in r.all]
        assert len(set(spans)) == len(spans) and base <= {name for name, *_ in spans}
        kept = [s for s in spans if s[0] in base]
        assert not any(b < d and c < e for name, b, e in spans if name not in base for _, c, d in kept[:200])
    assert find_personal_data(docs.filter("false")).count() == 0


def test_redaction_replaces_every_span(spark):
    texts = ["x" * 5000 + " a@b.example é" + "😀" * 5000 + " 1.2.3.4", "1.2.3.4", "a@b.example" * 3000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.clean for r in find_personal_data(docs).select("doc_id", redact(F.col("text"), F.col("pii.exact")).alias("clean")).collect()}
    assert got[0] == "x" * 5000 + " [EMAIL] é" + "😀" * 5000 + " [IP]" and got[1] == "[IP]"
    spans = [tuple(map(int, s.split(":")[1:])) for s in base_spans(texts[2]).split(",")]
    assert got[2].count("[EMAIL]") == len(spans)


def test_overlapping_spans_become_one(spark):
    spans = "array(named_struct('begin', 2, 'end', 6, 'kind', 'a'), named_struct('begin', 4, 'end', 5, 'kind', 'b'), " \
            "named_struct('begin', 5, 'end', 8, 'kind', 'c'), named_struct('begin', 8, 'end', 9, 'kind', 'd'))"
    assert spark.range(1).select(redact(F.lit("0123456789"), F.expr(spans))).first()[0] == "01[A][D]9"


def test_long_secrets_leave_no_tail(spark):
    secret = "AbCd1234" * 100  # made up
    others = [(k, f"token={k}Ab{k * 7919}cdEfgh{k * 31}Xy and {'word' * 6} here") for k in range(2, 300)]
    docs = spark.createDataFrame([(1, f"key: {secret} end"), *others], "doc_id long, text string")
    got = find_personal_data(docs).filter("doc_id = 1").select(redact(F.col("text"), F.col("pii.all"))).first()[0]
    assert got == "key: [SECRET] end"


def test_rare_evidence_is_learned_from(spark):
    """Two documents in 100,000 hold all proposals that prove anything (made up)."""
    right = " ".join(f"10.0.{k}.1" for k in range(40))
    wrong = " ".join(f"999.0.{k}.1" for k in range(40))
    docs = spark.range(100_000).select(F.when(F.col("id") == 7, right).when(F.col("id") == 70_007, wrong).otherwise("plain words").alias("text"))
    model, threshold = train_selector(docs)
    assert model.getNumTrees == 12 and 0.49 < threshold < 1


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 1000])
def test_running_sums(spark, n):
    got = spark.range(1).select(running(F.expr(f"slice(sequence(1, {max(n, 1)}), 1, {n})"), lambda a, b: a + b)).first()[0]
    assert got == [k * (k + 1) // 2 for k in range(1, n + 1)]


def test_a_very_long_text_takes_seconds(spark):
    rng = random.Random(2)
    text = " ".join(str(rng.randrange(10**9)) for _ in range(100_000))
    began = time.monotonic()
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert found.select(F.length(redact(F.col("text"), F.col("pii.all")))).first()[0]
    assert time.monotonic() - began < 180
