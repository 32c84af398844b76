"""Personal data in texts, and the words that give it away.

E-mail addresses, network addresses, card and phone numbers are found by their
form.  Taking them out isn't enough where the words around them point to the
same person.  How much a word tells about an address or number is estimated
from all documents: the pointwise mutual information of the two, as a share of
the information that the address or number itself carries.  A share of 1 means
that whoever reads the word knows it all.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import keep, values

#: Kinds found by their form, in the order of a document's spans.
KINDS = ("email", "ip", "card", "phone")
#: Share of the protected information from which a word counts as a hint, and from which as a giveaway.
HINT, GIVEAWAY = 0.9, 0.99
#: Words on either side of a protected value that are weighed.
NEIGHBOURS = 8
#: Different surroundings in which word and value must meet; copies of one passage are no evidence.
LEAST_CONTEXTS = 3
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")
_DOUBLED = str.maketrans("0123456789", "0246813579")

_SPANS = "array<struct<kind:string,start:long,end:long>>"
_SCANNED = (
    f"doc_id long, row long, spans {_SPANS}, "
    "near array<struct<value:long,context:long,words:array<struct<word:string,places:array<struct<start:long,end:long>>>>>>"
)


def protected_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every address and number, by kind and start; ends are exclusive."""
    spans = [("email", start, end) for start, end in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, looked for around each ``@`` so that long words cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _is_card(text: str) -> bool:
    """Whether a number has 16 to 19 digits and a right check digit."""
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and (sum(map(int, digits[-1::-2])) + sum(map(int, digits[-2::-2].translate(_DOUBLED)))) % 10 == 0


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _near(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The words around each protected value, those inside protected values left out."""
    covered, hidden, last = sorted((start, end) for _, start, end in spans), [], 0
    for start, end in covered:
        if end > last:
            hidden += [text[last : max(start, last)], "\0" * (end - max(start, last))]
            last = end
    words = [m.span() for m in _WORD.finditer("".join(hidden) + text[last:])]
    starts = [start for start, _ in words]
    found: dict[int, dict[str, set]] = {}
    for _, start, end in spans:
        place = bisect_left(starts, start)
        own = found.setdefault(_hash(text[start:end].lower()), {})
        for word in words[max(0, place - NEIGHBOURS) : place + NEIGHBOURS]:
            own.setdefault(text[slice(*word)].lower(), set()).add(word)
    return [
        {
            "value": value, "context": _hash(" ".join(own)),
            "words": [{"word": word, "places": [{"start": s, "end": e} for s, e in sorted(places)]} for word, places in own.items()],
        }
        for value, own in found.items()
    ]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(values(batch.column(0)), values(batch.column(1))):
            text = text or ""
            spans = protected_spans(text)
            rows.append({
                "doc_id": doc_id, "row": _hash(f"{doc_id} {text}"),
                "spans": [{"kind": kind, "start": start, "end": end} for kind, start, end in spans],
                "near": _near(text, spans) if spans else [],
            })
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_SCANNED_ARROW)


_PLACE = [("start", pa.int64()), ("end", pa.int64())]
_NEAR_WORD = pa.struct([("word", pa.string()), ("places", pa.list_(pa.struct(_PLACE)))])
_SCANNED_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("row", pa.int64()), ("spans", pa.list_(pa.struct([("kind", pa.string()), *_PLACE]))),
    ("near", pa.list_(pa.struct([("value", pa.int64()), ("context", pa.int64()), ("words", pa.list_(_NEAR_WORD))]))),
])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word occurs, added up within the task as far as memory allows."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in values(batch.column(0)):
            counts.update({word.lower() for word in set(_WORD.findall(text or ""))})
            if len(counts) >= HELD_WORDS:
                yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "documents"])
                counts.clear()
    yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "documents"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: where each document holds personal data, and words that disclose it.

    ``spans`` lists ``(kind, start, end)`` in code points, ends exclusive: the
    ``KINDS`` in that order, then ``giveaway`` and ``hint``, each by start.
    The last two are words within ``NEIGHBOURS`` words of a protected value
    that tell, measured over all documents, at least the share ``GIVEAWAY`` or
    ``HINT`` of what the value tells, and that stand beside it in
    ``LEAST_CONTEXTS`` different surroundings at least.

    A null or empty text has no spans.  Repeated rows each give a row, an
    empty table gives none, and other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    scanned = keep(documents.mapInArrow(_scan, _SCANNED))
    near = scanned.select("row", F.explode("near").alias("near")).select("row", "near.*")
    met = near.select("row", "value", "context", F.explode("words").alias("word")).select("row", "value", "context", "word.*")
    words = documents.select("text").mapInArrow(_count_words, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("word_documents"))
    disclosing = (
        met.groupBy("value", "word").agg(F.count("*").alias("together"), F.count_distinct("context").alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
        .join(near.groupBy("value").agg(F.count("*").alias("value_documents")), "value")
        .join(words, "word")
        .withColumn("all_documents", scanned.agg(F.count("*")).scalar())
        .select("value", "word", disclosed_share().alias("share")).where(F.col("share") >= HINT)
    )
    kind = F.when(F.col("share") >= GIVEAWAY, "giveaway").otherwise("hint")
    telling = (
        met.join(disclosing, ["value", "word"]).select("row", kind.alias("kind"), F.explode("places").alias("place"))
        .groupBy("row", "place").agg(F.min("kind").alias("kind"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "place.start", "place.end"))).alias("telling"))
    )
    spans = F.when(F.col("telling").isNull(), F.col("spans")).otherwise(F.concat("spans", "telling"))
    return scanned.select("doc_id", "row", "spans").join(telling, "row", "left").select("doc_id", spans.alias("spans"))


def disclosed_share() -> Column:
    """What a word tells about a value, as a share of what the value tells: 0 for chance, 1 for all."""
    information = F.log2(F.col("all_documents") / F.col("value_documents"))
    mutual = F.log2(F.col("together") * F.col("all_documents") / (F.col("value_documents") * F.col("word_documents")))
    return F.try_divide(mutual, information)


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` without what ``spans`` of :func:`find_personal_data` names.

    Protected values and hints are generalised to their kind, such as
    ``[email]`` or ``[hint]``; giveaways are removed.  Of overlapping spans,
    the first to start counts.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    instead = lambda s: F.when(s["kind"] == "giveaway", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    return F.aggregate(
        ordered, F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("end")),
        lambda so_far, s: F.when(s["start"] < so_far["end"], so_far).otherwise(F.struct(
            F.concat(so_far["done"], F.substring(text, so_far["end"].cast("int") + 1, (s["start"] - so_far["end"]).cast("int")), instead(s)).alias("done"),
            s["end"].alias("end"),
        )),
        lambda so_far: F.concat(so_far["done"], F.substring(text, so_far["end"].cast("int") + 1, F.length(text))),
    )
