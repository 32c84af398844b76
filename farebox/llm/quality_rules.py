"""Quality rules: plain length and repetition limits, then likeness to trusted text.

The likeness is the log-likelihood ratio of a text's hashed n-grams under two
multinomials, one of trusted documents and one of the whole corpus, divided by
the number of n-grams, which are single tokens and pairs of neighbours.  All
expressions are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the two multinomials; their weights travel as one array of this length.
BUCKETS = 1 << 15
#: Documents below this mean log ratio are rejected.
LEAST_RATIO = -0.25

_TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``.

    Words are runs between ASCII white space.  ``n_repeat_words`` counts the
    words that stand in an eight-word window found twice or more in the text.
    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0)

    def measures(words: Column) -> Column:
        n_words = F.size(words).cast("long")
        return _let(_repeated_words(words), lambda repeated: F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            ((n_words < 20) | (100 * repeated > 30 * n_words)).alias("base_failed"),
        ))

    measured = documents.withColumn("_measures", _let(F.array_remove(F.split(text, "[ \\t-\\r]+"), ""), measures))
    return measured.select(*documents.columns, "_measures.*")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _joined(hashes: Column, width: int) -> Column:
    """Hashes of all runs of ``2 * width`` words, from those of ``width``."""
    count = F.greatest(F.size(hashes) - width, F.lit(0))
    return F.transform(F.slice(hashes, 1, count), lambda own, i: F.xxhash64(own, F.get(hashes, i + width)))


def _distinct(hashes: Column) -> Column:
    return F.size(F.array_distinct(hashes)) == F.size(hashes)


def _repeated_words(words: Column) -> Column:
    """How many words lie in an eight-word window that the text holds twice or more.

    A text whose four-word runs all differ has no such window, which settles
    most texts early.
    """
    pairs = _let(_hashes(words), lambda own: _joined(own, 1))
    return _let(_let(pairs, lambda own: _joined(own, 2)), lambda fours: F.when(_distinct(fours), 0).otherwise(
        _let(_joined(fours, 4), lambda windows: F.when(_distinct(windows), 0).otherwise(_covered(windows)))
    ).cast("long"))


def _covered(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(placed, lambda rows: F.filter(
        rows,
        lambda row, k: F.coalesce(F.get(rows, k - 1)["h"] == row["h"], F.lit(False))
        | F.coalesce(F.get(rows, k + 1)["h"] == row["h"], F.lit(False)),
    ))
    starts = F.sort_array(F.transform(repeated, lambda row: row["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(-8).alias("last")),
        lambda seen, start: F.struct((seen["total"] + F.least(F.lit(8), start - seen["last"])).alias("total"), start.alias("last")),
        lambda seen: seen["total"],
    )


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it for every element.

    A named column wouldn't do: a filter on the result is moved below the
    column and then computes it anew at each mention.
    """
    return F.transform(F.array(value), body)[0]


def _ngrams(text: Column) -> Column:
    """Hashes of a text's single tokens and of its pairs of neighbours; marks count as tokens."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(_TOKENS), F.lit(0))
    return _let(_hashes(tokens), lambda hashes: F.concat(hashes, _joined(hashes, 1)))


def _bucket(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def ratio_weights(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the array of log ratios per bucket, each side smoothed by one count a bucket.

    ``trusted(doc_id)`` names the trusted documents.  Without any, all
    weights are equal and every text gets the same ratio.  Texts are dealt by
    ``doc_id`` however few documents are trusted, so that what a run needs
    grows evenly with the corpus.
    """
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)).hint("merge")
    marked = documents.select("doc_id", "text").join(marks, "doc_id", "left")
    counts = (
        marked.select("trusted", F.explode(_ngrams(F.col("text"))).alias("ngram"))
        .select("trusted", _bucket(F.col("ngram")).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted"))
    )
    filled = documents.sparkSession.range(BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left").select(
        "id", (F.coalesce("corpus", F.lit(0)) + 1).alias("corpus"), (F.coalesce("trusted", F.lit(0)) + 1).alias("trusted")
    )
    ordered = F.sort_array(F.collect_list(F.struct("id", "trusted", "corpus")))
    return filled.agg(ordered.alias("rows"), F.sum("corpus").alias("c"), F.sum("trusted").alias("t")).select(
        F.transform("rows", lambda row: F.log(row["trusted"] / F.col("t")) - F.log(row["corpus"] / F.col("c"))).alias("weights")
    )


def apply_quality_rules(documents: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``documents`` with the columns of :func:`text_measures`, ``ratio`` and ``kept``.

    A document is kept if it passes the base limits and its ``ratio`` is at
    least ``least_ratio``.  Rows stay as they are, repeated ones too; other
    columns are left alone, but for those named as a result column, which are
    replaced.  A text without tokens has ratio 0 and fails the base limits.
    """
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept")
    documents = documents.drop(*results, "_measures", "_weights")
    weighted = documents.withColumn("_weights", ratio_weights(documents, trusted).scalar())
    ratio = _let(_ngrams(F.coalesce("text", F.lit(""))), lambda ngrams: F.aggregate(
        ngrams, F.lit(0.0), lambda total, ngram: total + F.get(F.col("_weights"), _bucket(ngram))
    ) / F.greatest(F.size(ngrams), F.lit(1)))
    return text_measures(weighted.withColumn("ratio", ratio).drop("_weights")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)
    )
