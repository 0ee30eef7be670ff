"""Personal data in documents: exact rules, and boosted trees for what they miss.

Exact rules find e-mail addresses, IP addresses, card numbers and phone numbers.
They read on as far as a pattern allows and then reject the whole match, so a
card number beside a phone number can escape. Therefore looser generators
propose further, overlapping spans. Boosted trees score them by format and
context; they learn on all the same documents from proposals
that a checksum, a range or a telling word before them proves right or wrong;
undecided ones teach nothing. The threshold is set on held-out proposals. Local
phone numbers and written-out addresses that the text itself names need no score.

Everything happens inside a document's row: no text is moved or sorted. Only the
numbers that describe proposals are grouped, to learn from them.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.columns import Cuts, let, running
from moodlens.session import work_root

#: Exact patterns. Runs are possessive and begin at their first character, or
#: where the last match ended, so long runs take linear time.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser patterns for further spans: each sees less or more than the exact ones.
PROPOSED = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{2,63}+)",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "phone": r"\+?(?<![0-9])[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,4}){1,3}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{16,}+",
}
KINDS = [*PROPOSED]
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_TELLING = r"(?i)(?:pass(?:word|wd)?|token|secret|key)[\"' ]*[:=][\"' ]*$"
#: Words right before a phone number or an address that say what it is.
_PHONE_WORD = r"(?i)\b(?:tel|telephone|phone|call|mobile|cell|fax|whatsapp)\b[^0-9a-z]*(?:(?:me|us|at|on|no|number)\b[^0-9a-z]*)*$"
_MAIL_WORD = r"(?i)\b(?:e-?mail|mail|contact|write)\b[^0-9a-z]*(?:(?:me|us|at|to|address)\b[^0-9a-z]*)*$"
_WRITTEN_OUT = r"[(\[]at[)\]].*[(\[]dot[)\]]"
_DATE = r"^(?:[0-9]{4}([ .-])[0-9]{2}\1[0-9]{2}|[0-9]{2}([ .-])[0-9]{2}\2[0-9]{4})$"
_SPAN = "array<struct<begin:int,end:int,value:string,before:string,after:string>>"
#: A match is judged by so many characters before it and after it.
CONTEXT, BEHIND = 24, 2
_FOUND = "array<struct<rank:int,begin:int,end:int,kind:string>>"

FEATURES = ["kind", "length", "digits", "capitals", "small", "signs", "changes", "checksum", "octets", "plus",
            "word_before", "digit_near"]


def located(text: Column, pattern: str) -> Column:
    """All matches from left to right, with their context.

    Each has ``begin``, ``end`` (exclusive, in code points), ``value``, ``before`` and
    ``after``. The text is cut into matches and gaps once; places come from their
    lengths, and context from the match's neighbours, at most one match away.
    """
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                     F.split(text, pattern, -1).alias("gap"))
    at = lambda values, i: F.coalesce(F.get(values, i), F.lit(""))
    tail = lambda value: F.right(value, F.lit(CONTEXT))
    head = lambda value: F.left(value, F.lit(BEHIND))

    def spans(p: Column) -> Column:
        match, gap = p["match"], p["gap"]
        ends = running(F.transform(match, lambda m, i: F.length(m) + F.length(at(gap, i))), lambda a, b: a + b)
        return let(ends, lambda end: F.transform(match, lambda m, i: F.struct(
            (F.get(end, i) - F.length(m)).alias("begin"), F.get(end, i).alias("end"), m.alias("value"),
            tail(F.concat(tail(at(gap, i - 1)), tail(at(match, i - 1)), tail(at(gap, i)))).alias("before"),
            head(F.concat(head(at(gap, i + 1)), head(at(match, i + 1)))).alias("after"))))

    return let(parts, spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str, value: Column) -> Column:
    """Whether an exact match keeps to the rules of its kind."""
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": n.between(13, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": n.between(9, 15),
    }[kind]


def exact_spans(text: Column, kind: str) -> Column:
    needed = {"email": "@", "phone": r"\+[0-9]"}.get(kind, "[0-9]")
    found = F.filter(located(text, EXACT[kind]), lambda s: is_valid(kind, s["value"]))
    return F.when(text.rlike(needed), found).otherwise(F.array().cast(_SPAN))


def proposals(text: Column) -> Column:
    """Proposed spans of all kinds with their features."""
    def describe(kind: str, s: Column) -> Column:
        v = s["value"]
        count = lambda chars: F.length(F.regexp_replace(v, f"[^{chars}]", "")).cast("double")
        before = s["before"]
        around = F.concat(F.right(before, F.lit(BEHIND)), F.lit("|"), s["after"])
        flag = lambda c: c.cast("double")
        number = _digits(v)
        values = [F.lit(float(KINDS.index(kind))), F.length(v).cast("double"), count("0-9"), count("A-Z"), count("a-z"),
                  count(" ().-"), F.size(F.split(v, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")).cast("double"),
                  flag(F.call_function("luhn_check", number)), flag(is_valid("ip", v)), flag(v.startswith("+")),
                  flag(before.rlike(r"[A-Za-z][\"' ]*[:=]?[\"' ]*$")), flag(around.rlike("[0-9]"))]
        return F.struct(F.lit(kind).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"),
                        v.alias("value"), before.alias("before"), F.array(*values).alias("features"))

    none = F.array().cast("array<struct<kind:string,begin:int,end:int,value:string,before:string,features:array<double>>>")
    parts = []
    for kind, pattern in PROPOSED.items():
        spans = F.transform(located(text, pattern), partial(describe, kind))
        parts.append(F.when(text.rlike(r"@|\(at\)|\[at\]" if kind == "email" else "[0-9]"), spans).otherwise(none))
    return F.concat(*parts)


def _named(p: Column) -> Column:
    """Whether the text says that a proposal is a phone number or an address, in whatever form."""
    value, before = p["value"], p["before"]
    phone = before.rlike(_PHONE_WORD) & F.length(_digits(value)).between(7, 15) & ~value.rlike(_DATE)
    return (F.when(p["kind"] == "phone", phone)
            .when(p["kind"] == "email", before.rlike(_MAIL_WORD) | value.rlike(_WRITTEN_OUT)).otherwise(False))


def _proof(p: str = "p") -> Column:
    """1 or 0 where checksum, range, length or the words before a proposal settle what it is, else null."""
    value, kind, n = F.col(f"{p}.value"), F.col(f"{p}.kind"), F.length(_digits(F.col(f"{p}.value")))
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    no_phone = ~n.between(7, 15) | value.rlike(_DATE) | is_valid("ip", value) | is_valid("card", value)
    right = (F.when(_named(F.col(p)), True)
             .when(kind == "email", F.when(value.rlike("^" + EXACT["email"][len(r"(?:\G|(?<![A-Za-z0-9._%+-]))"):] + "$"), True))
             .when(kind == "ip", is_valid("ip", value))
             .when(kind == "card", is_valid("card", value))
             .when(kind == "phone", F.when(value.startswith("+") & is_valid("phone", value), True).when(no_phone, False))
             .otherwise(mixed & (F.col(f"{p}.before").rlike(_TELLING) | value.rlike("^AKIA[0-9A-Z]{16}$"))))
    return right.cast("double")


def tree_score(model: GBTClassificationModel, features: Column) -> Column:
    """The model's probability as an expression, so that it can be used inside arrays."""
    def walk(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(features[split.featureIndex()] <= float(split.threshold()), walk(node.leftChild())).otherwise(
            walk(node.rightChild()))

    margin = reduce(lambda a, b: a + b, (
        walk(tree._call_java("rootNode")) * float(weight) for tree, weight in zip(model.trees, model.treeWeights)))
    return 1 / (1 + F.exp(-2 * margin))


def train_selector(docs: DataFrame, precision: float = 0.99, seed: int = 11) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees and a threshold, learned from all documents of (``text``).

    Proposals with the same features and proof become one row that weighs as much as
    all of them, so the trees read few rows however many documents there are.
    The threshold is the lowest at which ``precision`` of the held-out
    proposals above it are right. Without both right and wrong proposals there
    is nothing to learn, and the result is None.
    """
    proven = (docs.select(F.explode_outer(proposals(F.col("text"))).alias("p")).filter("p is not null")
              .select("p.features", _proof().alias("label"), (F.pmod(F.xxhash64("p.value"), F.lit(4)) == 0).alias("held_out"))
              .filter("label is not null").groupBy("features", "label", "held_out").agg(F.count("*").cast("double").alias("weight"))
              .withColumn("features", array_to_vector("features")).checkpoint())
    sides = {(r.held_out, r.label) for r in proven.select("held_out", "label").distinct().collect()}
    if not {(False, 0.0), (False, 1.0)} <= sides:
        return None
    # The trees look for split points in at most max(10,000, maxBins ** 2) rows: here, in all.
    bins = max(32, math.isqrt(proven.count()) + 1)
    model = GBTClassifier(maxIter=12, maxDepth=4, maxBins=bins, weightCol="weight", seed=seed).fit(proven.filter("not held_out"))
    scored = proven.filter("held_out").select(
        "label", "weight", F.round(tree_score(model, vector_to_array("features")), 2).alias("score"))
    counts = {r.score: (r.right, r.n) for r in
              scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect()}
    threshold, right, seen = 1.0, 0.0, 0
    for score in sorted(counts, reverse=True):
        right, seen = right + counts[score][0], seen + counts[score][1]
        if score >= 0.5 and right >= precision * seen:
            threshold = score
    return model, threshold - 0.005


def _with_others(exact: Column, chosen: Column) -> Column:
    """``exact`` and those of the ``chosen`` spans that overlap none of them, each once, by kind and place."""
    placed = lambda spans, is_exact: F.transform(spans, lambda s: F.struct(
        s["begin"].alias("begin"), s["end"].alias("end"), s["rank"].alias("rank"), s["kind"].alias("kind"),
        F.lit(is_exact).alias("exact")))
    none = F.lit(2**31 - 1)

    def kept(spans: Column) -> Column:
        # In order of place, an exact span overlaps if an earlier one ends late or a later one begins early.
        ends = running(F.transform(spans, lambda s: F.when(s["exact"], s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        begins = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(s["exact"], s["begin"]).otherwise(none))),
                                   lambda a, b: F.least(a, b)))
        same = lambda s, t: (s["begin"] == t["begin"]) & (s["end"] == t["end"]) & (s["rank"] == t["rank"])
        return let(F.struct(ends.alias("ends"), begins.alias("begins")), lambda near: F.filter(spans, lambda s, i: s["exact"] | (
            (F.get(near["ends"], i) <= s["begin"]) & (F.get(near["begins"], i) >= s["end"])
            & ~F.coalesce(same(s, F.get(spans, i - 1)), F.lit(False)))))

    return F.array_sort(F.transform(let(F.array_sort(F.concat(placed(exact, True), placed(chosen, False))), kept), lambda s: F.struct(
        s["rank"].alias("rank"), s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "pii") -> DataFrame:
    """Find personal data in every text; keeps all columns of ``docs``.

    Adds ``name``, a struct of ``exact`` (spans that the exact rules accept, by
    kind) and ``all`` (these and the selected proposals that overlap none of
    them), each an array of ``kind``, ``begin`` and ``end`` (code points, end
    exclusive), ordered by kind and place. Null and empty texts have none.
    A column of that name in the input is replaced.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    selector = train_selector(docs.select(text.alias("text")))
    as_spans = lambda spans, kind: F.transform(spans, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), s["begin"].alias("begin"), s["end"].alias("end"),
        F.lit(kind).alias("kind")))
    exact = F.concat(*(as_spans(exact_spans(text, kind), kind) for kind in EXACT))
    is_chosen = _named
    if selector is not None:
        model, threshold = selector
        is_chosen = lambda p: _named(p) | (tree_score(model, p["features"]) >= threshold)
    chosen = F.transform(F.filter(proposals(text), is_chosen), lambda p: F.struct(
        p["features"][0].cast("int").alias("rank"), p["begin"].alias("begin"), p["end"].alias("end"),
        p["kind"].alias("kind")))
    chosen = F.when(text.rlike(r"[0-9@]|\(at\)|\[at\]"), chosen).otherwise(F.array().cast(_FOUND))
    both = let(exact, lambda e: F.struct(e.alias("exact"), let(chosen, lambda c: F.when(
        F.size(c) == 0, F.array_sort(e)).otherwise(_with_others(e, c))).alias("all")))
    return docs.withColumn(name, both)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["begin"].alias("begin"), (-s["end"]).alias("before"), s["kind"].alias("kind"))))

    def pieces(cuts: Column, found: Column, ends: Column) -> Column:
        """What stands before each span and the span's name, then the rest of the text."""
        reached = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        named = F.transform(found, lambda s, i: F.when(s["begin"] >= reached(i), F.concat(
            Cuts.between(cuts, reached(i), s["begin"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(F.lit("")))
        last = F.get(ends, F.size(ends) - 1)
        return F.concat(F.array_join(named, ""), Cuts.between(cuts, last, F.length(text)))

    ends = lambda found: running(F.transform(found, lambda s: -s["before"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, let(Cuts.of(text), lambda cuts: let(by_place, lambda found: let(
        ends(found), lambda e: pieces(cuts, found, e))))).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:begin:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
