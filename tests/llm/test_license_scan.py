"""Licence scan against a direct search of every text."""

import re

from marquee.llm.license_scan import PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    "Licensed under CC BY-NC 4.0.\nAll rights reserved.", None, "", "?!", "plain words only",
    "cc by cc by\tCC-BY", "This work is licensed under the GNU General Public License, version 3.",
    "Ünder the Apache License, licensed Version 2.0 " + "filler " * 3000,
    "under " + "filler " * 60 + "licensed the apache license version",
    "x " * 500 + "Permission is hereby granted, free of charge,\nto any person obtaining a copy of this stuff",
    "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
    "All tables in the hall are reserved for guests of the human rights festival",
    "intro " * 200 + TEMPLATES[-1][1].title().replace(" Gnu", ", GNU") + " outro" * 200,
]


def _expected(text, share):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    at, base, labels, best = [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        at += found
        base |= {label} if found else set()
    for label, template in TEMPLATES:
        want, reach = set(template.split()), len(template.split())
        for i, w in enumerate(words):
            if w in want:
                held = len(want & set(words[max(0, i - reach + 1):i + reach])) / len(want)
                if held >= share:
                    labels.add(label)
                    best = max(best, held)
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), 1.0 if at else best)


def test_matches_direct_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, label string")
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i] == _expected(text, 0.9), text


def test_words_far_apart_are_no_notice(spark):
    docs = spark.createDataFrame([(1, TEXTS[-2])], "doc_id long, text string")
    assert scan_licenses(docs).first().labels == ""


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
