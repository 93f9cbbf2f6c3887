"""Mixing documents to target token weights per domain, with soft membership.

A classifier trained on a table of labelled documents predicts how likely each
document belongs to each domain. Nonnegative document rates are then fitted by
projected-gradient least squares, so that the expected tokens of every domain
match their targets while as many documents as possible stay at one copy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_hashing import byte_class, slices
from marquee.session import stored

LETTERS = byte_class("".join(chr(i) for i in range(128) if not chr(i).isalpha()))
MARKS = ~LETTERS & byte_class(" \t\n\v\f\r0123456789")


def _terms(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct hashes of each text's words and runs of marks, case kept, and its number of words."""
    out, words = [], []
    for part in slices(texts, lower=False):
        found = [part.runs(kind) for kind in (LETTERS, MARKS)]
        hashes = [part.hashes(starts, ends).view(np.int64) for starts, ends, _ in found]
        (_, _, first), (_, _, second) = found
        words.append(np.diff(first))
        out += [np.unique(np.concatenate((hashes[0][a:b], hashes[1][c:d])))
                for a, b, c, d in zip(first[:-1], first[1:], second[:-1], second[1:], strict=True)]
    return out, np.concatenate(words) if words else np.zeros(0, dtype=np.int64)


@dataclass
class DomainModel:
    """Evidence of each known term for each domain, and the logistic layer that turns its sums into posteriors."""

    domains: list[str]
    terms: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def scores(self, terms: list[np.ndarray]) -> np.ndarray:
        """Per text and domain, the strongest evidence and the sum of all, scaled down for the many terms of long texts."""
        out = np.zeros((len(terms), 2, self.evidence.shape[1]))
        for i, own in enumerate(terms):
            if len(self.terms) and len(own):
                at = np.minimum(np.searchsorted(self.terms, own), len(self.terms) - 1)
                found = self.evidence[at[self.terms[at] == own]]
                if len(found):
                    out[i] = found.max(axis=0), found.sum(axis=0) / np.sqrt(10 + len(found))
        return out.reshape(len(terms), -1)

    def posteriors(self, terms: list[np.ndarray]) -> np.ndarray:
        logits = self.scores(terms) @ self.weights.T + self.intercept
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, max_documents: int = 20_000, max_terms: int = 100_000) -> DomainModel:
    """Fit the classifier on ``labelled(doc_id, text, domain)``.

    Above ``max_documents`` rows an even sample of about that many is used,
    chosen by a hash of the id. Half of them count terms, of which at most
    ``max_terms`` with the strongest evidence are kept; the other half fits the
    logistic layer. Rows with a null domain are left out. Where they leave
    nothing to tell domains by, the model's only domain is ``all``.
    """
    labelled = labelled.select("doc_id", "text", "domain").dropna(subset=["domain"])
    share = min(1.0, max_documents / max(1, labelled.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("domain sample")), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.withColumn("place", place).filter(F.col("place") < share)
    counting = F.col("place") < share / 2
    sizes = {r["domain"]: r["count"] for r in chosen.filter(counting).groupBy("domain").count().collect()}
    domains = sorted(sizes)
    untrained = DomainModel(["all"], np.zeros(0, dtype=np.int64), np.zeros((0, 1)), np.zeros((1, 2)), np.zeros(1))
    if len(domains) < 2:
        return untrained

    def distinct(texts: pa.Array) -> pa.Array:
        own = _terms(texts)[0]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in own]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*own, np.zeros(0, dtype=np.int64)])))

    terms = chosen.filter(counting).select("domain", F.explode(F.arrow_udf(distinct, "array<long>")("text")).alias("term"))
    rate = {d: (F.count(F.when(F.col("domain") == d, 1)) + 0.5) / (sizes[d] + 1) for d in domains}
    every = (F.count("*") + 0.5) / (sum(sizes.values()) + 1)
    certain = F.count("*") / (F.count("*") + 20)  # few documents say little
    logs = F.array(*[F.log(rate[d] / every) * certain for d in domains])
    strongest = (terms.groupBy("term").agg(F.count("*").alias("documents"), logs.alias("evidence")).filter("documents >= 5")
                 .orderBy(F.desc(F.array_max(F.transform("evidence", F.abs))), "term").limit(max_terms)
                 .toArrow().sort_by("term"))
    if not len(strongest):
        return untrained
    evidence = np.array(strongest["evidence"].to_pylist(), dtype=float).reshape(-1, len(domains))
    model = DomainModel(domains, strongest["term"].to_numpy(), evidence, np.tile(np.eye(len(domains)), 2), np.zeros(len(domains)))

    shared = chosen.sparkSession.sparkContext.broadcast(model)
    scores = F.arrow_udf(lambda texts: pa.array(shared.value.scores(_terms(texts)[0]).tolist(), pa.list_(pa.float64())),
                         "array<double>")
    rows = (chosen.filter(~counting & F.col("domain").isin(domains))
            .select(array_to_vector(scores("text")).alias("features"),
                    (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double").alias("label")))
    rows = stored(rows, "domain_scores")
    if rows.select("label").distinct().count() == len(domains):
        fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=50).fit(rows)
        model.weights, model.intercept = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    return model


def membership(text: Column, model: DomainModel, documents: DataFrame) -> Column:
    """``struct(tokens, posteriors)``: a text's number of words and its probability of each domain."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        terms, words = _terms(texts)
        return pa.StructArray.from_arrays(
            [pa.array(words.astype(np.int64)), pa.array(shared.value.posteriors(terms).tolist(), pa.list_(pa.float64()))],
            ["tokens", "posteriors"])

    # not deterministic to the optimiser, which would otherwise predict once for a filter and again for the result
    return F.arrow_udf(run, "tokens long, posteriors array<double>").asNondeterministic()(text)


def reachable_targets(members: DataFrame, weights: dict[str, float], domains: list[str]) -> np.ndarray:
    """Token totals that keep all text of the domain with the largest weight.

    The other weights are upper shares of the total: a domain that holds less
    keeps what it has and never shrinks the main one. Where the main domain is
    not among ``domains``, all of them keep what they have.
    """
    have = np.array(members.select([F.coalesce(F.sum(F.col("tokens") * F.get("posteriors", F.lit(k))), F.lit(0.0))
                                    for k in range(len(domains))]).first(), dtype=float)
    share = np.array([weights.get(d, 0.0) for d in domains]) / sum(weights.values())
    main = np.array([d == max(weights, key=weights.get) for d in domains])
    if not main.any():
        return have
    share[main] = 1 - share[~main].sum()
    # the total is smallest where exactly the domains below their share count with what they have
    order = np.lexsort((np.divide(have, share, out=np.full(len(have), np.inf), where=share > 0), ~main))
    total = (have[order].cumsum() / np.maximum(share[order].cumsum(), 1e-12)).min()
    return np.where(main, have, np.minimum(have, share * total))


#: Departures from one copy up to this size are dropped and larger ones reduced by it, so that few documents are thinned or repeated.
SETTLED = 0.4


def rate_of(posteriors: Column, steps: list[np.ndarray]) -> Column:
    """A document's rate after some gradient steps from one copy, projected onto nonnegative rates.

    It stays at exactly one until the steps call for a change above ``SETTLED``.
    """
    move = F.array(*[F.lit(float(y)) for y in np.sum(steps, axis=0)]) if steps else F.array().cast("array<double>")
    change = F.aggregate(F.zip_with(posteriors, move, lambda p, y: F.coalesce(p * y, F.lit(0.0))), F.lit(0.0), lambda a, b: a + b)
    beyond = F.signum(change) * F.greatest(F.abs(change) - SETTLED, F.lit(0.0))
    return F.greatest(1 - beyond, F.lit(0.0))


def fit_rates(members: DataFrame, targets: np.ndarray, tolerance: float = 1e-4) -> list[np.ndarray]:
    """Steps whose rates bring the expected tokens of ``members(tokens, posteriors)`` to the targets.

    Documents that stay at one copy count with it, so the others make up for
    them. Each step aggregates the table once: the domains' totals and how they
    react to a change of the rates that are neither zero nor one. A step that
    goes too far is taken again, shorter. Where nonnegative rates can't reach the
    targets, the fit ends at the least-squares solution.
    """
    size, p = len(targets), [F.get("posteriors", F.lit(k)) for k in range(len(targets))]
    scale = max(float(targets.sum()), 1.0)
    slack = 1e-5 * scale  # tokens of error that a unit step is worth; bounds the steps where targets are out of reach

    def sums(rows: DataFrame, columns: list[Column]) -> np.ndarray:
        return np.array([v or 0.0 for v in rows.select([F.sum(c) for c in columns]).first()], dtype=float)

    def products(tokens: Column) -> list[Column]:
        return [tokens * p[j] * p[k] for j in range(size) for k in range(size)]

    def state(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rate = F.col("rate")
        live = F.when((rate > 0) & (rate != 1), F.col("tokens")).otherwise(0)
        values = sums(members.withColumn("rate", rate_of(F.col("posteriors"), steps)),
                      [rate * F.col("tokens") * p[k] for k in range(size)] + products(live))
        return values[:size] - targets - slack * np.sum([np.zeros(size), *steps], axis=0), values[size:].reshape(size, size)

    steps: list[np.ndarray] = []
    error, reaction = state(steps)
    if np.abs(error).max() <= tolerance * scale:
        return steps
    every, caution = sums(members, products(F.col("tokens"))).reshape(size, size), 0.3
    while np.abs(error).max() > tolerance * scale:
        move = np.linalg.solve(reaction + caution * every + slack * np.eye(size), error)
        new_error, new_reaction = state([*steps, move])
        if new_error @ move < 0:
            caution *= 4
            continue
        steps, error, reaction, caution = [*steps, move], new_error, new_reaction, caution / 4
    return steps


def copies(rate: Column, doc_id: Column) -> Column:
    """Whole copies of a document: its rate rounded up or down by a hash of its id, so that totals hold on average."""
    chance = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + chance).cast("int")
