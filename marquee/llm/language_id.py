"""Language identification, words first.

A word seen in training scores by its log frequency in each language. An unseen
word falls back to its character n-grams, longest first: the first length at
which any of its n-grams is known decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text_hashing import TextSlice, byte_class, slices
from marquee.session import stored

UNKNOWN = "und"
LONGEST = 5
#: ASCII characters that are not lower-case letters separate words; other scripts' characters don't.
NOT_LETTERS = "".join(chr(i) for i in range(128) if not 97 <= i <= 122)
INSIDE = byte_class(NOT_LETTERS)


@dataclass
class LanguageModel:
    """Log frequencies per language, keyed by hash: words under 0, n-grams under their length."""

    languages: list[str]
    prior: np.ndarray
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def rows(self, kind: int, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in a table, -1 where it is unknown."""
        keys = self.tables[kind][0]
        if not len(keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, at, -1)


def _table(terms: pa.Array, languages: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the terms and their smoothed log frequencies per language."""
    hashes = [s.hashes(s.bounds[:-1], s.bounds[1:]) for s in slices(terms, lower=False)]
    keys, row = np.unique(np.concatenate(hashes or [np.zeros(0, dtype=np.uint64)]), return_inverse=True)
    freq = np.full((len(keys), width), 0.5)
    np.add.at(freq, (row, languages), counts)
    return keys, np.log(freq) - np.log(np.maximum(freq.sum(axis=0), 1))


def _most_frequent(terms: DataFrame, most: int) -> DataFrame:
    """At most ``most`` terms of each kind and language: those above the count at which more would qualify."""
    above = Window.partitionBy("kind", "lang").orderBy(F.desc("n"))
    floors = (terms.groupBy("kind", "lang", "n").agg(F.count("*").alias("terms"))
              .withColumn("so_far", F.sum("terms").over(above)).filter(F.col("so_far") <= most)
              .groupBy("kind", "lang").agg(F.min("n").alias("floor")))
    return terms.join(F.broadcast(floors), ["kind", "lang"]).filter("n >= floor").drop("floor")


def train(labelled: DataFrame, max_documents: int = 20_000, max_terms: int = 20_000) -> LanguageModel:
    """Fit the model on ``labelled(doc_id, text, lang)``; rows with a null text or language are left out.

    Above ``max_documents`` rows an even sample of about that many is used,
    chosen by a hash of the id. ``max_terms`` bounds the words, and the n-grams
    of each length, kept for each language: the most frequent stay.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    share = min(1.0, max_documents / max(1, labelled.count()))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) < share * 1_000_000)
    prior = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    languages = sorted(prior)
    words = (chosen.select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("term"))
             .filter("term != ''").groupBy("term", "lang").agg(F.count("*").alias("n")))
    grams = F.expr(f"""flatten(transform(sequence(1, {LONGEST}), k -> if(length(term) < k, array(),
        transform(sequence(1, length(term) - k + 1), i -> struct(k as kind, substring(term, i, k) as term)))))""")
    pieces = (words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("gram.kind", "gram.term", "lang")
              .agg(F.sum("n").alias("n")))
    terms = stored(words.filter("n > 1").select(F.lit(0).alias("kind"), "term", "lang", "n").unionByName(pieces),
                   "language_terms")
    kept = _most_frequent(terms, max_terms).toArrow()
    kind, n = kept["kind"].to_numpy(), kept["n"].to_numpy()
    language = np.searchsorted(np.array(languages, dtype=object), kept["lang"].to_numpy()) if languages else kind
    tables = {}
    for k in range(LONGEST + 1):
        here = np.flatnonzero(kind == k)
        tables[k] = _table(kept["term"].combine_chunks().take(pa.array(here)), language[here], n[here], len(languages))
    counts = np.array([prior[x] for x in languages], dtype=float)
    return LanguageModel(languages, np.log(counts / counts.sum()) if languages else counts, tables)


def _unseen(model: LanguageModel, part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Scores of words that training did not see, by their longest known n-grams."""
    out = np.zeros((len(starts), len(model.languages)))
    first_bytes = np.flatnonzero((part.data & 0xC0) != 0x80)
    begin, until = np.searchsorted(first_bytes, starts), np.searchsorted(first_bytes, ends)
    cuts = np.append(first_bytes, len(part.data))
    left = np.arange(len(starts))
    for k in range(LONGEST, 0, -1):
        number = np.maximum(until[left] - begin[left] - k + 1, 0)
        owner = np.repeat(np.arange(len(left)), number)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
        at = begin[left][owner] + inside
        rows = model.rows(k, part.hashes(cuts[at], cuts[at + k]))
        known = rows >= 0
        found = np.bincount(owner[known], minlength=len(left))
        logs = model.tables[k][1][rows[known]]
        sums = np.stack([np.bincount(owner[known], weights=logs[:, j], minlength=len(left))
                         for j in range(out.shape[1])], axis=1)
        hit = found > 0
        out[left[hit]] = sums[hit] / found[hit, None]
        left = left[~hit]
        if not len(left):
            break
    return out


def _slice_scores(model: LanguageModel, part: TextSlice) -> np.ndarray:
    """Log probability of each language for each text of a slice, up to a constant."""
    starts, ends, first = part.runs(INSIDE)
    hashes = part.hashes(starts, ends)
    distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    rows = model.rows(0, distinct)
    scores = np.zeros((len(distinct), len(model.languages)))
    scores[rows >= 0] = model.tables[0][1][rows[rows >= 0]]
    new = example[rows < 0]
    if len(new):
        scores[rows < 0] = _unseen(model, part, starts[new], ends[new])
    text = np.repeat(np.arange(len(part)), np.diff(first))
    return np.stack([np.bincount(text, weights=scores[which, j], minlength=len(part))
                     for j in range(scores.shape[1])], axis=1) + model.prior


def predict_texts(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """Best language and its probability for each text, as a struct array."""
    lettered = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
    best, score = np.zeros(len(texts), dtype=int), np.zeros(len(texts))
    if model.languages:
        for part in slices(pc.utf8_lower(texts), lower=False):
            logs = _slice_scores(model, part)
            here = slice(part.first, part.first + len(part))
            best[here] = logs.argmax(axis=1)
            score[here] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    known = lettered & bool(model.languages)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, score, 0.0))],
        ["lang_pred", "score"])


def language_of(model: LanguageModel, text: Column, documents: DataFrame) -> Column:
    """``struct(lang_pred, score)`` of a text column.

    ``und`` with score 0 for a null text, a text without any letter, or an
    untrained model. Ties go to the first language in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return predict_texts(shared.value, texts)

    # not deterministic to the optimiser, which would otherwise predict once for a filter and again for the result
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
