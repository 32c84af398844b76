"""Personal data in small texts made up here; no address or number belongs to anyone."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from farebox.llm.personal_data import find_personal_data, protected_spans, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _right_check_digit(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and _right_check_digit(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                found.append((kind, *match.span()))
    return found


def test_spans_equal_those_of_plain_patterns():
    chosen = random.Random(2)
    texts = ["".join(chosen.choices(letters, k=50)) for letters in ("a1.@-_ é", "12.3 -", "+1( )2.-9", "0123456789- ", "ab@.c") for _ in range(4000)]
    found = [protected_spans(text) for text in texts]
    assert found == [_plain_spans(text) for text in texts]
    assert {kind for spans in found for kind, _, _ in spans} == set(PATTERNS)


def test_very_long_words_take_little_time():
    assert protected_spans("1" * 400_000 + "a" * 400_000 + "@" * 400_000) == []


def _rows(spark, texts):
    return spark.createDataFrame([(i, text, "x", 0) for i, text in enumerate(texts)], "doc_id long, text string, spans string, row int")


def test_words_that_point_to_a_protected_value_are_found(spark):
    """Zorblatt stands only beside one address; Quix beside it and once elsewhere in twenty; common words everywhere."""
    texts = [f"write to Zorblatt at z@made-up.example about case{i} soon" for i in range(5)]
    texts += [f"write to someone at desk{i} about case{i} soon" for i in range(60)]
    # Copies of one passage are no evidence for their other words.
    texts += ["Gromp lives at 10.0.0.1 here"] * 9 + [None, "", "Zorblatt alone"]
    documents = _rows(spark, texts)
    found = documents.select("doc_id", "text").join(find_personal_data(documents), "doc_id")
    rows = {r.doc_id: r for r in found.withColumn("clean", sanitised(F.col("text"), F.col("spans"))).collect()}
    assert len(rows) == len(texts)
    assert [(s.kind, texts[0][s.start : s.end]) for s in rows[0].spans] == [("email", "z@made-up.example"), ("hint", "Zorblatt")]
    assert rows[0].clean == "write to [hint] at [email] about case0 soon"
    assert [s.kind for s in rows[65].spans] == ["ip"] and rows[65].clean == "Gromp lives at [ip] here"
    assert all(rows[i].spans == [] for i in (*range(5, 65), 74, 75, 76))


def test_repeated_rows_stay_and_no_rows_give_none(spark):
    documents = _rows(spark, ["mail a@b.example"]).union(_rows(spark, ["mail a@b.example"]))
    assert [len(r.spans) for r in find_personal_data(documents).collect()] == [1, 1]
    assert find_personal_data(documents.where("false")).count() == 0
