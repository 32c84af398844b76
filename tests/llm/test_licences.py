"""Licence notices found through the index, against trying every passage at every word; the texts are made up here."""

from __future__ import annotations

import random

from farebox.llm.licence_texts import PASSAGES, PHRASES
from farebox.llm.licences import LEAST_SHARE, PositionalIndex, licence_words, scan_licences

TEMPLATES = [(label, text, text, True) for label, text in PHRASES.items()] + [
    (label, text, key, False) for label, passages in PASSAGES.items() for text, key in passages.items()
]


def _texts():
    chosen = random.Random(3)
    vocabulary = sorted({word.decode() for _, text, *_ in TEMPLATES for word in licence_words(text)})
    for _, text, *_ in TEMPLATES:
        yield text
    for _, text, *_ in TEMPLATES * 12:
        words = [word.decode() for word in licence_words(text)]
        for _ in range(chosen.randrange(5)):
            words[chosen.randrange(len(words))] = chosen.choice(vocabulary)
        before, after = (chosen.choices(vocabulary, k=chosen.randrange(12)) for _ in range(2))
        yield " ".join([*before, *words[chosen.randrange(3) == 0 :], *after])


def _every_start(index, words):
    """Phrase places and labels without the index."""
    places, labels = [], set()
    for label, template, weights, key, whole in index.templates:
        for start in range(-len(template), len(words)):
            here = [words[k] if 0 <= k < len(words) else b"" for k in range(start, start + len(template))]
            share = 1.0 if here == template else sum(w for w, a, b in zip(weights, here, template, strict=True) if a == b)
            if whole and here == template:
                places.append(start)
                labels.add(label)
            elif not whole and share >= LEAST_SHARE and b" ".join(key) in b" ".join(here):
                labels.add(label)
    return len(places), ",".join(sorted(labels))


def test_the_index_finds_what_trying_every_word_finds():
    chosen = random.Random(4)
    vocabulary = {word for _, text, *_ in TEMPLATES for word in licence_words(text)}
    index = PositionalIndex(TEMPLATES, {word: chosen.uniform(0.1, 9) for word in sorted(vocabulary)})
    found = [index.scan(licence_words(text)) for text in _texts()]
    assert [(row[1], row[5]) for row in found] == [_every_start(index, licence_words(text)) for text in _texts()]
    assert {label for row in found for label in row[5].split(",")} >= {*PHRASES, *PASSAGES}


def test_notices_are_found_anywhere_in_a_long_text(spark):
    notice = "Permission is hereby granted, free of charge, to every person obtaining a copy of this software"
    rows = [(1, "word " * 400_000 + notice), (2, notice), (2, notice), (3, "Permission is granted to every person"), (4, None), (5, "any other text")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.labels) for r in found] == [(1, "mit"), (2, "mit"), (2, "mit"), (3, ""), (4, ""), (5, "")]
