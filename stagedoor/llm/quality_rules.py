"""Quality rules: fixed measures of each text, and lines that too many documents of a host share.

Boilerplate shows as lines that recur across a host's documents. Lines are
normalised and hashed, each is counted in the host's documents, copies included,
and lines above the limit are taken as removed from all but the first of them. A document that loses most of its text
that way is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import numbered, written

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, signs: str) -> Column:
    return F.translate(text, signs, "")


def _split_words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def _windows(words: Column) -> Column:
    """A hash of each run of ``WINDOW`` words, in order."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) >= WINDOW, _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))))
    ).otherwise(F.array().cast("array<bigint>"))


def _words_covered(windows: Column) -> Column:
    """Words in the windows that occur more than once, each word counted once."""

    def repeated(ordered: Column) -> Column:
        same = lambda i, other: F.coalesce(F.get(ordered, other)["h"] == F.get(ordered, i)["h"], F.lit(False))
        numbers = F.filter(F.transform(ordered, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["i"])),
                           lambda i: i.isNotNull())
        return F.aggregate(
            F.array_sort(numbers), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda done, i: F.struct((i + WINDOW).alias("end"),
                                     (done["n"] + i + WINDOW - F.greatest(i, done["end"])).alias("n")))["n"]

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ordered, repeated))


def measures(docs: DataFrame, host: str) -> DataFrame:
    """The fixed measures of every whole text, and the hash and length of its normalised lines."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    plain = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[\s\d\p{Punct}]+", " "))
    found = docs.select(
        "doc_id", F.col(host).cast("string").alias("host"), F.xxhash64("text").alias("content"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        _let(lines, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
        _let(_split_words(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _let(_windows(words), _words_covered).cast("long").alias("n_repeat_words"))).alias("words"),
        F.transform(lines, lambda line: _let(plain(line), lambda x: F.struct(
            F.xxhash64(x).alias("line"), F.length(x).alias("chars")))).alias("lines"))
    return found.select("*", "words.*").drop("words")


def _lost_chars(rows: DataFrame, line_limit: int) -> DataFrame:
    """Characters each row loses with the lines that over ``line_limit`` documents of its host have."""
    # Repeated rows are one document; each row without an id is its own.
    rows = rows.withColumn("document", F.coalesce(
        F.col("doc_id").cast("string"), F.concat(F.lit("row "), F.col("row_number").cast("string"))))
    # The lines of equal texts are counted once, with the number of documents as weight.
    texts = rows.groupBy("host", "content", "document").agg(F.min("row_number").alias("row_number")) \
        .groupBy("host", "content").agg(F.min("row_number").alias("row_number"), F.count("*").alias("documents")) \
        .select("row_number", "documents")
    line = rows.select("row_number", "host", "content", "document", F.explode("lines").alias("x")).select(
        "row_number", "host", "content", "document", "x.*").filter("chars > 0")
    common = line.join(texts, "row_number").drop("chars").distinct().groupBy("host", "line").agg(
        F.sum("documents").alias("n"), F.min_by(F.struct("content", "document"), "row_number").alias("keeper")) \
        .filter(F.col("n") > line_limit).select(F.col("host").alias("of"), "line", "keeper")
    common = written(common, "common-lines")
    # The first document with a line keeps it: of copies and near copies one stays whole.
    return line.join(common, (line["host"].eqNullSafe(common["of"])) & (line["line"] == common["line"])
                     & ((line["content"] != common["keeper.content"]) | (line["document"] != common["keeper.document"]))).groupBy("row_number").agg(F.sum("chars").alias("lost"))


def judge_quality(docs: DataFrame, host: str = "source", line_limit: int = 50, least_left: float = 0.3) -> DataFrame:
    """Measure and judge every whole text.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``host``; others
    are ignored. Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. A text
    fails with under 20 words, or with over 30 % of its words in repeated runs
    of eight. Otherwise it is kept if at least ``least_left`` of its characters
    stay after the common lines are removed. A null text has no words and fails;
    documents without a host count as one host. Repeated rows are judged alike,
    and an empty table gives no rows.
    """
    rows = numbered(measures(docs, host))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    judged = rows.withColumn("chars", chars).drop("lines").join(_lost_chars(rows, line_limit), "row_number", "left")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("chars") - F.coalesce("lost", F.lit(0))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (left >= least_left * F.col("chars"))).alias("kept"))
