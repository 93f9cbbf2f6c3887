"""Finding licence notices in texts.

Every block of text that contains at least a given share of a notice template's
words is found by an exact set-similarity join: template words are ordered from
rare to common over the whole corpus, only the rarest few of each template (its
prefix) are looked up, and blocks that are too short or whose first match comes
too late in that order are dropped before the full comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import stored

#: Characters that separate words: all ASCII except digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases whose every occurrence is reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as they commonly stand above or below a text, with their labels: short forms, then whole notice texts.
TEMPLATES = [
    ("gpl", "this work is licensed under the gnu general public license version"),
    ("apache", "licensed under the apache license version"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution international license"),
    ("cc-by", "licensed under cc by"),
    ("reserved", "all rights reserved"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
            "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
            "and this permission notice shall be included in all copies or substantial portions of the software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met redistributions of source code must retain the above copyright notice this list of "
            "conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice "
            "this list of conditions and the following disclaimer in the documentation and or other materials provided with "
            "the distribution"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at unless "
               "required by applicable law or agreed to in writing software distributed under the license is distributed on an "
               "as is basis without warranties or conditions of any kind either express or implied see the license for the "
               "specific language governing permissions and limitations under the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation either version of the license or at your option any later "
            "version this program is distributed in the hope that it will be useful but without any warranty without even the "
            "implied warranty of merchantability or fitness for a particular purpose"),
]


def words(text: Column) -> Column:
    """Lower-cased words of a text (A-Z only); none for a null text."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), lambda w: w != "")


def phrase_places(tokens: Column, phrase: str) -> Column:
    """Word positions, from 0, at which the phrase's words stand one after another."""
    parts = phrase.split()

    def here(i):
        return reduce(lambda a, b: a & b, [F.get(tokens, i + k) == p for k, p in enumerate(parts)])

    starts = F.filter(F.sequence(F.lit(0), F.size(tokens) - len(parts)), here)
    none = F.array().cast("array<int>")
    return F.when(F.arrays_overlap(tokens, F.array(F.lit(parts[0]))) & (F.size(tokens) >= len(parts)), starts).otherwise(none)


def _template_prefixes(templates: list[tuple[str, str]], counts: dict[str, int], share: float) -> list[dict]:
    """Each template's distinct words from rare to common, how many a block must hold, and its prefix."""
    out = []
    for label, text in templates:
        length = len(text.split())
        tokens = sorted(set(text.split()), key=lambda w: (counts.get(w, 0), w))
        need = -(-len(tokens) * round(share * 100) // 100)
        out += [{"token": t, "rank": i, "label": label, "tokens": tokens, "need": need, "length": length}
                for i, t in enumerate(tokens[:len(tokens) - need + 1])]
    return out


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, share: float = 0.9) -> DataFrame:
    """Licence phrases and notices of every document, one row per input row.

    ``n_words`` counts all words; ``n_base`` the places where a phrase stands,
    with the first and last of them in ``first_word`` and ``last_word`` (null
    if there is none). ``base_labels`` are the phrases' labels and ``labels``
    adds those of the templates found, both sorted and comma-joined. ``score``
    is 1 for a document with a phrase, else the best share of a template that
    one of its blocks holds (0 if none reaches ``share``).

    A block is the run of words that reaches the template's own length to each
    side of a matching word, so a notice is found whether or not it has a line of
    its own. Null and empty texts give no words and empty labels. Extra columns
    are ignored.
    """
    spark = documents.sparkSession
    reach = max(len(text.split()) for _, text in templates)
    vocabulary = sorted({w for _, text in templates for w in text.split()})
    tokens = documents.select("doc_id", "text").withColumn("tokens", words(F.col("text")))

    counts = (tokens.select(F.explode(F.filter("tokens", lambda w: w.isin(vocabulary))).alias("token"))
              .groupBy("token").count())
    prefixes = _template_prefixes(templates, {r["token"]: r["count"] for r in counts.collect()}, share)
    rare = sorted({p["token"] for p in prefixes})

    places = {p: f"at_{i}" for i, p in enumerate(phrases)}
    hits = F.filter(F.transform("tokens", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    blocks = F.transform(hits, lambda i: F.struct(
        F.get("tokens", i).alias("token"), F.least(i, F.lit(reach - 1)).alias("at"),
        F.slice("tokens", F.greatest(i - reach + 1, F.lit(0)) + 1, F.lit(2 * reach - 1)).alias("around")))
    found = F.array_sort(F.flatten(F.array(*places.values())))
    scanned = stored(
        tokens.select("doc_id", F.xxhash64("text").alias("text_key"), F.size("tokens").cast("long").alias("n_words"),
                      *[phrase_places(F.col("tokens"), p).alias(name) for p, name in places.items()],
                      blocks.alias("blocks"))
        .select("doc_id", "text_key", "n_words", "blocks", F.size(found).cast("long").alias("n_base"),
                F.get(found, F.lit(0)).cast("long").alias("first_word"),
                F.element_at(F.when(F.size(found) > 0, found), -1).cast("long").alias("last_word"),
                F.array_compact(F.array(*[F.when(F.size(name) > 0, F.lit(phrases[p])) for p, name in places.items()]))
                .alias("base")),
        "license_scan")

    wanted = spark.createDataFrame(prefixes, "token string, rank int, label string, tokens array<string>, need int, length int")
    first = F.greatest(F.col("at") - F.col("length") + 1, F.lit(0))
    block = F.array_distinct(F.slice("around", first + 1, F.col("at") + F.col("length") - first))
    shared = F.size(F.array_intersect("block", "tokens"))
    matches = (scanned.select("text_key", F.explode("blocks").alias("b")).select("text_key", "b.*")
               .join(F.broadcast(wanted), "token").withColumn("block", block)
               .filter((F.size("block") >= F.col("need")) & (F.size("tokens") - F.col("rank") >= F.col("need")))
               .withColumn("held", shared).filter(F.col("held") >= F.col("need"))
               .groupBy("text_key").agg(F.collect_set("label").alias("more"),
                                        F.max(F.col("held") / F.size("tokens")).alias("best")))
    all_labels = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    return (scanned.drop("blocks").join(matches, "text_key", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
                    F.array_join(F.array_sort(all_labels), ",").alias("labels"),
                    F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
