"""Licence notices in texts, found through a positional index of their rare words.

The index holds the rarest words of each passage with their places in it.  A
text's words are looked up there, and a passage may start where the places of
at least two of its rare words agree.  Only there is it compared in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.licence_texts import PASSAGES, PHRASES
from farebox.llm.storage import values

#: Share of a passage's words, weighted by rarity, that must stand at their places.
LEAST_SHARE = 0.8

_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def licence_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def scan_licences(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``, with what licence notices its whole text holds.

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are the smallest and largest of their word numbers from 0,
    null if there are none.  ``base_labels`` names the phrases and ``labels``
    the passages too, each once, sorted and joined by commas.  ``score`` is the
    best share of a passage found, 0 to 1.  A null text counts as empty; other
    columns are ignored; repeated rows keep a row each; an empty table gives no
    rows.
    """
    templates = [(label, phrase, phrase, True) for label, phrase in PHRASES.items()]
    templates += [(label, text, key, False) for label, passages in PASSAGES.items() for text, key in passages.items()]
    vocabulary = frozenset(word for _, text, _, _ in templates for word in licence_words(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in values(batch.column(0)):
                seen.update(vocabulary.intersection(licence_words(text)))
                seen[b""] += 1
        yield pa.record_batch([[w.decode() for w in seen], list(seen.values())], ["word", "documents"])

    counted = documents.select("text").mapInArrow(count, "word string, documents long").groupBy("word").agg(F.sum("documents"))
    frequency = {word.encode(): n for word, n in counted.collect()}
    index = PositionalIndex(templates, {w: math.log((frequency.get(b"", 0) + 1) / (frequency.get(w, 0) + 0.5)) for w in vocabulary})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [index.scan(licence_words(text)) for text in values(batch.column(1))]
            columns = list(zip(*rows, strict=True)) or [()] * len(schema)
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, schema.types)], ["doc_id", *schema.names])

    schema = pa.schema({
        "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    })
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


class PositionalIndex:
    """Passages by their rarest words, each with its place in the passage.

    ``templates`` holds label, text, key phrase and whether the text must stand
    word for word.  As many of a passage's rarest words are indexed as it takes
    that any text with enough of the passage holds two of them at least.
    """

    def __init__(self, templates: list[tuple[str, str, str, bool]], rarity: dict[bytes, float]) -> None:
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.templates = []
        for number, (label, text, key, whole) in enumerate(templates):
            words = licence_words(text)
            weights = [max(rarity[word], 1e-6) for word in words]
            weights = [weight / sum(weights) for weight in weights]
            indexed = 0.0
            for order, place in enumerate(sorted(range(len(words)), key=lambda k: -weights[k])):
                # The first is the heaviest: a text that lacks all but one of these lacks at least the others' weight.
                if order > 1 and (whole or indexed > 1 - LEAST_SHARE + 1e-9):
                    break
                indexed += weights[place] if order else 0.0
                self.postings[words[place]].append((number, place))
            self.templates.append((label, words, weights, licence_words(key), whole))

    def starts(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Passages with the word numbers at which they may start: where two of their rare words agree."""
        if self.postings.keys().isdisjoint(words):
            return []
        agreeing = Counter(
            (number, at - place) for at, word in enumerate(words) if word in self.postings for number, place in self.postings[word]
        )
        return [start for start, rare_words in agreeing.items() if rare_words > 1]

    def scan(self, words: list[bytes]) -> tuple:
        """The result columns for one text's words."""
        places: list[int] = []
        base, labels, best = set(), set(), 0.0
        for number, start in self.starts(words):
            label, template, weights, key, whole = self.templates[number]
            here = [words[k] if 0 <= k < len(words) else b"" for k in range(start, start + len(template))]
            share = 1.0 if here == template else sum(w for w, a, b in zip(weights, here, template, strict=True) if a == b)
            if whole and here == template:
                base.add(label)
                places.append(start)
            elif whole or share < LEAST_SHARE or not _holds(here, key):
                share = min(share, 0.99) / 2
            else:
                labels.add(label)
            best = max(best, min(share, 1.0))
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), best,
        )


def _holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[k : k + len(phrase)] == phrase for k in range(len(words) - len(phrase) + 1))
