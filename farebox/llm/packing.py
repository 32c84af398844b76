"""Packing of token streams into training sequences, cut where it hurts least."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import values

SEQUENCE_TOKENS = 2048
#: The id that ends each document.
END_OF_DOCUMENT = 1
#: What a cut costs, in tokens of padding: between sentences, and within one.
SENTENCE_CUT, WORD_CUT = 2, 12
#: Tokens over which cuts are chosen together.
STRETCH_TOKENS = 1 << 20
#: Words whose ids a Python worker remembers from one task to the next.
REMEMBERED_WORDS = 1_500_000

_TRAILING = ".,!*$%&#;:?"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_sequences(documents: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``documents(doc_id, text)`` and their places in sequences of at most ``sequence_tokens``.

    Each row's ids and :data:`END_OF_DOCUMENT` follow one another in row order.
    Cuts minimise padding plus a cost for cutting a document.  What is left at
    the end of a partition fills sequences whose lengths are powers of two,
    which need no padding.  A null text counts as empty and gives one piece,
    the end id.  Repeated rows are packed each time; other columns are ignored.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        packer = StreamPacker(encoder.sentence_ends(), sequence_tokens, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(*map(values, batch.columns), strict=True):
                packer.add(doc_id, encoder.encode(text or "") + END_OF_DOCUMENT.to_bytes(4, "little"))
                if packer.waiting >= STRETCH_TOKENS:
                    yield packer.pieces(final=False)
        yield packer.pieces(final=True)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )


class WordEncoder:
    """Ids of texts as little-endian 32-bit numbers, word by word.

    The vocabulary never joins characters across blanks, so a text's ids are
    those of its words in turn, and each different word is encoded only once.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def sentence_ends(self) -> np.ndarray:
        """Ids of the marks that end a sentence."""
        return np.unique(np.concatenate([self._ids([mark])[0] for mark in (".", "!", "?", "!!", "...")]))

    def _ids(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """The ids of one text, without added special ids."""
        words = text.replace("\n", " ").split(" ")
        known = self.known
        missing = {word for word in words if word not in known}
        if missing:
            if len(known) + len(missing) > REMEMBERED_WORDS:
                known.clear()
                missing = set(words)
            parts = {word: _word_and_marks(word) for word in missing}
            new = list({part for pair in parts.values() for part in pair if part not in known})
            known.update((word, ids.tobytes()) for word, ids in zip(new, self._ids(new), strict=True))
            known.update((word, known[core] + known[marks]) for word, (core, marks) in parts.items())
        return b"".join([known[word] for word in words])


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which its next task finds again."""
    return WordEncoder(definition)


def _word_and_marks(word: str) -> tuple[str, str]:
    """A word and the marks after it, which have ids of their own; letters of plain words in lower case.

    Marks part only from an ASCII letter or digit.  The tokenizer may turn
    another letter into one with a combining mark, which joins what follows.
    """
    core = word.rstrip(_TRAILING)
    if not core or not (core[-1].isascii() and core[-1].isalnum()):
        return word, ""
    return core.lower() if core.isascii() and core.isalpha() else core, word[len(core) :]


class StreamPacker:
    """Cuts a stream of documents into sequences and says where each piece went."""

    def __init__(self, sentence_ends: np.ndarray, size: int, first_sequence: int) -> None:
        self.sentence_ends, self.size, self.sequence = sentence_ends, size, first_sequence
        self.documents: list[tuple[int, bytes, int]] = []
        self.waiting = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.documents.append((doc_id, ids, 0))
        self.waiting += len(ids) // 4

    def pieces(self, final: bool) -> pa.RecordBatch:
        """Places of all pieces up to the last cut; unless ``final``, the rest waits for more documents."""
        ids = np.frombuffer(b"".join(ids[4 * start :] for _, ids, start in self.documents), "<u4")
        ends = np.cumsum([len(ids) // 4 - start for _, ids, start in self.documents], dtype=np.int64)
        cuts = choose_cuts(np.flatnonzero(np.isin(ids, self.sentence_ends)) + 1, ends, self.size)
        last = cuts[-1] if cuts else 0
        if final:
            while last < len(ids):
                last += min(self.size, 1 << (len(ids) - last).bit_length() - 1)
                cuts.append(last)
        rows, at, cut, begin = [], 0, 0, 0
        rest: list[tuple[int, bytes, int]] = []
        for (doc_id, own, start), end in zip(self.documents, ends.tolist(), strict=True):
            while at < end and cut < len(cuts):
                stop = min(end, cuts[cut])
                length = stop - at
                rows.append((doc_id, start, length, zlib.crc32(memoryview(own)[4 * start : 4 * (start + length)]), len(own) // 4, self.sequence, at - begin))
                start, at = start + length, stop
                if at == cuts[cut]:
                    cut, begin, self.sequence = cut + 1, at, self.sequence + 1
            if at < end:
                rest.append((doc_id, own, start))
                at = end
        self.documents, self.waiting = rest, len(ids) - last
        columns = zip(*rows, strict=True) if rows else [()] * 7
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.record_batch([pa.array(column, pa.int64()) for column in columns], names)


def choose_cuts(sentences: np.ndarray, documents: np.ndarray, size: int) -> list[int]:
    """Where to end sequences of at most ``size`` tokens so that padding plus the cost of cuts is least.

    The cost up to a place is ``size - place`` plus its own cost plus the
    least ``cost + place`` among the places up to ``size`` before it.  A queue
    whose costs rise from front to back holds that minimum.  The last cut
    lies within ``size`` of the end; the rest is left to the caller.
    """
    if not len(documents) or documents[-1] <= size:
        return []
    total = int(documents[-1])
    places = np.union1d(np.union1d(sentences, documents), np.arange(size, total, size // 16))
    costs = np.full(len(places), WORD_CUT)
    costs[np.searchsorted(places, sentences)] = SENTENCE_CUT
    costs[np.searchsorted(places, documents)] = 0
    before = [0] * len(places)
    queue = deque([(0, 0, -1)])
    best = (float("inf"), -1)
    for k, (place, cost) in enumerate(zip(places.tolist(), costs.tolist(), strict=True)):
        while place - queue[0][1] > size:
            queue.popleft()
        reached, _, before[k] = queue[0]
        value = reached + size + cost
        if place >= total - size and value - place < best[0]:
            best = (value - place, k)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, k))
    cuts, k = [], best[1]
    while k >= 0:
        cuts.append(int(places[k]))
        k = before[k]
    return cuts[::-1]
