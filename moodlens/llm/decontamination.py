"""Benchmark passages in documents, found by winnowing.

A passage is 13 consecutive words of a benchmark item, or all words of a shorter
item. Of the six 8-word hashes in any 13 words, the smallest is the passage's
fingerprint, so a document that shares a passage shares its fingerprint too.
Fingerprints are few and narrow; they select the documents in which the full
passages are then looked up.

Benchmark items share instructions and templates, so one passage may belong to very
many. Each passage therefore carries the number of its set of items, and sets
are expanded once for each combination that occurs, not for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.columns import let, small_to_all
from moodlens.session import work_root

PASSAGE_WORDS = 13
GRAM_WORDS = 8
#: Share of a document's words inside benchmark passages from which it is contaminated.
CONTAMINATED_SHARE = 0.05
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters a to z and characters beyond ASCII, in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _NOT_WORD), "")


def _beside(a: Column, b: Column, shift: int, combine) -> Column:
    """``combine(a[i], b[i + shift])`` for all ``i`` for which both exist."""
    n = F.greatest(F.size(b) - shift, F.lit(0))
    return F.zip_with(F.slice(a, 1, n), F.slice(b, F.lit(shift + 1), n), combine)


def run_hashes(hashes: Column, n: int) -> Column:
    """Hash of each run of ``n`` consecutive values, by doubling."""
    if n == 1:
        return hashes
    pair = lambda x, y: F.xxhash64(x, y)
    doubled = let(run_hashes(hashes, n // 2), lambda half: _beside(half, half, n // 2, pair))
    return _beside(doubled, hashes, n - 1, pair) if n % 2 else doubled


def fingerprints(hashes: Column) -> Column:
    """The smallest 8-word hash of each 13 words, repeats left out."""
    least = lambda x, y: F.least(x, y)
    of_two = let(run_hashes(hashes, GRAM_WORDS), lambda g: _beside(g, g, 1, least))
    of_six = let(of_two, lambda two: let(_beside(two, two, 2, least), lambda four: _beside(four, two, 4, least)))
    return F.array_distinct(of_six)


def _exploded(table: DataFrame, values: Column, name: str) -> DataFrame:
    # The outer form keeps the optimizer from computing `values` again in a filter.
    return table.select("*", F.explode_outer(values).alias(name)).filter(F.col(name).isNotNull())


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Measure how much of each document consists of benchmark passages.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    passage), ``n_items`` (items with occurring passages), ``items_sha256`` (of
    their ids, sorted as text and joined by commas) and ``contaminated`` (hit
    words are 5 % of all or more). Null and empty texts have no words, items
    without words occur nowhere, and repeated documents are measured one by one.
    """
    work_root(docs.sparkSession)
    hashed = lambda text: F.transform(words(text), lambda w: F.xxhash64(w))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), hashed(F.col(item_text_col)).alias("h"))
    items = items.withColumn("n", F.least(F.size("h"), F.lit(PASSAGE_WORDS))).filter("n > 0").checkpoint()
    lengths = [r.n for r in items.select("n").distinct().collect()]
    by_length = lambda h, n: run_hashes(h, n)
    passages = None
    for n in lengths:
        of_n = _exploded(items.filter(F.col("n") == n), by_length(F.col("h"), n), "passage").select(
            "item", "passage", F.lit(n).alias("n"))
        passages = of_n if passages is None else passages.union(of_n)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if passages is None:
        return docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           *_item_columns(F.array().cast("array<string>")), F.lit(False).alias("contaminated"))
    held_by = passages.groupBy("passage", "n").agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn(
        "set", F.xxhash64("items")).checkpoint()
    passages = small_to_all(held_by.select("passage", "n", "set"))
    sets = held_by.select("set", "items").dropDuplicates(["set"])

    def marks(h: Column) -> Column:
        """What selects documents: fingerprints, and all runs as long as a short item."""
        parts = [fingerprints(h) if n == PASSAGE_WORDS else by_length(h, n) for n in lengths]
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    wanted = small_to_all(_exploded(items, marks(F.col("h")), "mark").select("mark").distinct().checkpoint())
    chosen = (_exploded(docs.select("doc_id", let(hashed(F.col("text")), marks).alias("marks")), F.col("marks"), "mark")
              .join(wanted, "mark").select(F.col("doc_id").alias("chosen_id"), F.lit(True).alias("chosen"))
              .distinct().checkpoint())
    chosen = small_to_all(chosen)

    runs = lambda h: F.concat(*(
        F.transform(by_length(h, n), lambda p, i: F.struct(i.alias("at"), p.alias("passage"))) for n in lengths))
    looked_up = (docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"]), "left")
                 .select("doc_id", F.monotonically_increasing_id().alias("row"), "chosen", words(F.col("text")).alias("w"))
                 .select("doc_id", "row", F.size("w").alias("n_words"),
                         F.when(F.col("chosen"), let(F.transform("w", lambda x: F.xxhash64(x)), runs)).alias("runs")))
    found = (looked_up.select("doc_id", "row", "n_words", F.explode_outer("runs").alias("run"))
             .select("doc_id", "row", "n_words", "run.*")
             .join(passages, "passage", "left")
             .filter("set is not null or at is null or at = 0")
             .groupBy("row", "doc_id", "n_words")
             .agg(F.collect_set(F.when(F.col("set").isNotNull(), F.struct("at", "n", "set"))).alias("found")))
    return _counted(found, sets)


def _counted(found: DataFrame, sets: DataFrame) -> DataFrame:
    """Counts from the passages found in each document, (``at``, ``n``, ``set``), and the items of each set."""
    def cover(so_far: Column, run: Column) -> Column:
        end = run["at"] + run["n"]
        new = F.greatest(end - F.greatest(run["at"], so_far["end"]), F.lit(0))
        return F.struct((so_far["hit"] + new).alias("hit"), F.greatest(end, so_far["end"]).alias("end"))

    hit = F.aggregate(F.array_sort("found"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
                      cover, lambda s: s["hit"])
    measured = found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("found", lambda f: f["set"]))).alias("sets")).withColumn(
        "combination", F.xxhash64("sets")).checkpoint()
    some = measured.filter("n_hit > 0")
    items = (some.select("combination", "sets").dropDuplicates(["combination"])
             .select("combination", F.explode("sets").alias("set")).join(sets, "set")
             .groupBy("combination").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
             .select("combination", *_item_columns(F.col("items"))))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
    counted = some.join(items, "combination").select(columns).unionAll(
        measured.filter("n_hit = 0").select("doc_id", "n_words", "n_hit", *_item_columns(F.array().cast("array<string>"))))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= CONTAMINATED_SHARE * F.col("n_words")))


def _item_columns(items: Column) -> list[Column]:
    return [F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256")]
