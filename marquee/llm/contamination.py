"""Finding passages of a benchmark in training documents by winnowing.

Both sides keep the smallest word-gram hash of every sliding window as their
fingerprints. Two texts that share a passage of the guaranteed length have the
same grams in it, so the same one is smallest and both keep it. A join of the
fingerprints, behind a filter of the benchmark's, therefore finds every shared
passage; its places are then compared word by word and joined up to whole spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.license_scan import words
from marquee.session import stored

#: Words in a gram. A shorter passage is one gram of its own length.
GRAM = 5
#: Most 64-bit words of the filter of benchmark grams. With many more grams it lets more documents pass, but stays right.
FILTER_WORDS = 1 << 14


def _text_key(text: Column) -> Column:
    """128 bits that stand for a text, so that copies are compared once."""
    return F.struct(F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))


def winnowed(tokens: Column, length: int) -> Column:
    """Fingerprints that any two word lists sharing ``length`` consecutive words have in common there.

    Each is a 32-bit gram hash above the gram's 32-bit word position, both in
    one ``long``, so that the smallest of a window is also the leftmost.
    """
    gram = min(GRAM, length)
    window = length - gram + 1

    def starts(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    grams = F.transform(starts(F.size(tokens) - gram + 1),
                        lambda i: F.shiftleft(F.xxhash64(F.slice(tokens, i + 1, gram)), 32) + i)
    if window == 1:
        return grams
    # a list of one element binds the grams to a name, so that they are hashed once and not for every window
    return F.flatten(F.transform(F.array(grams), lambda g: F.array_distinct(
        F.transform(starts(F.size(g) - window + 1), lambda i: F.array_min(F.slice(g, i + 1, window))))))


class GramFilter:
    """A Bloom filter as a constant of the plan: three bits for each of some grams of given lengths."""

    def __init__(self, grams: DataFrame):
        """Set the bits of ``grams(gram, length)`` by an aggregation over words."""
        wanted, self.words = grams.count() // 2, 1
        while self.words < min(wanted, FILTER_WORDS):
            self.words *= 2
        places = F.array(*self._places(F.col("gram"), F.col("length")))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
        held = dict(grams.select(F.explode(places).alias("place")).groupBy((F.col("place") / 64).cast("int")).agg(F.bit_or(bit)).collect())
        self.bits = F.split(F.lit(",".join(str(held.get(i, 0)) for i in range(self.words))), ",").cast("array<long>")

    def _places(self, gram: Column, length: Column) -> list[Column]:
        h = F.xxhash64(gram, length)
        return [F.shiftrightunsigned(h, 21 * i).bitwiseAND(64 * self.words - 1) for i in range(3)]

    def may_hold(self, gram: Column, length: int) -> Column:
        tests = [F.getbit(F.get(self.bits, F.shiftright(p, 6).cast("int")), p.bitwiseAND(63).cast("int")) == 1
                 for p in self._places(gram, F.lit(length))]
        return reduce(Column.__and__, tests)


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``(item_id, length, window)``: every run of ``length`` words of an item; a shorter item is one run."""
    tokens = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("tokens")).filter(F.size("tokens") > 0)
    own = F.least(F.size("tokens"), F.lit(length))
    runs = F.transform(F.sequence(F.lit(1), F.size("tokens") - own + 1), lambda i: F.slice("tokens", i, own))
    return tokens.select("item_id", own.alias("length"), F.explode(runs).alias("window")).distinct()


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Passages of benchmark items in every document: ``(doc_id, n_words, spans, items)``, one row per input row.

    ``spans`` are the stretches of words (``start`` from 0, ``end`` exclusive)
    covered by runs of ``length`` words that an item contains too; an item with
    fewer words must occur whole. ``items`` are the ids of those items as sorted
    strings. Case of A-Z and punctuation are ignored. Null and empty texts have
    no words and no spans, on either side. Items without an id mark words but
    are not listed. Other columns are ignored.
    """
    wanted = stored(_windows(benchmark, length), "benchmark_windows")
    lengths = sorted(r["length"] for r in wanted.select("length").distinct().collect())
    grams = stored(reduce(DataFrame.unionByName, [
        wanted.filter(F.col("length") == n).select(F.explode(winnowed(F.col("window"), n)).alias("print"), "length") for n in lengths or [length]])
        .select(F.shiftright("print", 32).alias("gram"), "length").distinct(), "benchmark_grams")
    known = GramFilter(grams)

    def screened(n: int) -> Column:
        return F.filter(winnowed(F.col("tokens"), n), lambda p: known.may_hold(F.shiftright(p, 32), n))

    text = F.coalesce("text", F.lit(""))
    scanned = documents.select("doc_id", text.alias("text"), _text_key(text).alias("text_key"), words(F.col("text")).alias("tokens")).select(
        "doc_id", "text", "text_key", F.size("tokens").cast("long").alias("n_words"), *[screened(n).alias(f"prints_{n}") for n in lengths])
    some = reduce(Column.__or__, [F.size(f"prints_{n}") > 0 for n in lengths], F.lit(False))
    scanned = stored(scanned.withColumn("text", F.when(some, F.col("text"))), "fingerprints")
    if not lengths:
        return scanned.select("doc_id", "n_words", F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
                              F.array().cast("array<string>").alias("items"))

    def places(n: int) -> DataFrame:
        """Where a run of ``n`` words may begin, by the fingerprints that both sides keep."""
        room = n - min(GRAM, n)
        found = (scanned.select("text_key", "n_words", F.explode(f"prints_{n}").alias("print"))
                 .withColumn("gram", F.shiftright("print", 32)).join(grams.filter(F.col("length") == n), "gram"))
        at = F.col("print").bitwiseAND(0x7FFFFFFF).cast("int")
        first, last = F.greatest(at - room, F.lit(0)), F.least(at, F.col("n_words").cast("int") - n)
        return found.filter(first <= last).select(
            "text_key", "length", F.explode(F.sequence(first, last)).alias("start")).distinct()

    candidates = stored(reduce(DataFrame.unionByName, map(places, lengths)).groupBy("text_key")
                        .agg(F.collect_list(F.struct("start", "length")).alias("places")), "possible_passages")
    texts = (scanned.filter("text is not null").select("text_key", "text")
             .join(candidates.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"]))
    runs = F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"), F.slice("tokens", p["start"] + 1, p["length"]).alias("window")))
    matches = stored(texts.select("text_key", words(F.col("text")).alias("tokens")).join(candidates, "text_key")
                     .select("text_key", F.explode(runs).alias("run")).select("text_key", "run.*")
                     .join(wanted.select("window").distinct(), "window", "left_semi"), "passages")
    items = (matches.select("text_key", "window").distinct().join(wanted.select("window", "item_id"), "window")
             .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (scanned.select("doc_id", "text_key", "n_words").join(_spans(matches).join(items, "text_key"), "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items")))


def _spans(matches: DataFrame) -> DataFrame:
    """Overlapping and touching matches of each text, joined up."""
    order = Window.partitionBy("text_key").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.select("text_key", "start", end.alias("end"), F.coalesce(F.col("start") > reached, F.lit(True)).cast("int").alias("new"))
            .withColumn("span", F.sum("new").over(Window.partitionBy("text_key").orderBy("start", "end")))
            .groupBy("text_key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
