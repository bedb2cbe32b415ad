"""Removing lines that repeat an earlier line, up to one changed word.

Equal lines are found by hash. For the rest, every line is indexed under the hashes of its
variants, each with one word left out. Two lines that differ in one replaced word have the same
variant at the same place; if one line has a word more, one of its variants is the other line.
So lines within one word of each other meet in a join on equal hashes, however many share a key,
and each needs only the earliest line of its key. One edit leaves the first or the second half of
a line intact, so lines whose halves both occur nowhere else are set aside before variants are made.

A line goes only if it is close to one that stays. Lines close to nothing but removed lines are
looked at again among what is left of their keys, until each line is decided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.session import checkpoint_root

#: In shorter lines one word is too large a part to call the rest a copy; they must be equal.
MIN_WORDS = 5


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line that repeats an earlier line of any document, with the line it repeats."""
    return find_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))


def find_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to remove: ``doc_id``, ``line_no``, ``kept_doc_id``, ``kept_line_no``, ``word_edits``.

    Lines are separated by newlines, words by single spaces. A line repeats another one if they are
    equal (``word_edits`` 0) or, where both have ``min_words`` or more, become equal when one word is
    replaced, inserted or removed (1). Going by ``doc_id`` and line number (from 0), a line stays
    unless it repeats an earlier one that stays; ``kept_...`` names such a line. A document
    without ``doc_id`` comes first. Blank lines always stay, and null and empty texts have no lines to
    remove. Rows that repeat as a whole count as one document.
    """
    return _repeated(docs, min_words).select(
        "doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), "word_edits"
    )


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that ``find_repeated_lines`` names, in their own columns.

    A document of which only blank lines stay repeats others as a whole and is left out. Documents that
    had no text before stay as they are.
    """
    gone = (
        _repeated(docs, min_words)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.collect_set("line_no").alias("_gone"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    kept = docs.join(gone, same, "left").where(F.col("_gone").isNull() | F.exists(left, _has_text))
    return kept.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def _n_words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _has_text(line: Column) -> Column:
    return line.rlike(r"\S")


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(_has_text(F.col("line"))).withColumn("n_words", _n_words(F.col("line")))


def _repeated(docs: DataFrame, min_words: int) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    lines = _lines(docs)
    place = F.struct("doc_id", "text_key", "line_no")
    found = lines.select("doc_id", "text_key", "line_no", F.xxhash64("line").alias("line_key"), _half_keys(min_words))
    first = found.groupBy("line_key").agg(F.min(place).alias("first"), F.first("halves").alias("halves")).checkpoint()
    close = _repeats_of_staying_lines(_one_word_apart(lines.where(F.col("n_words") >= min_words), first))
    kept = first.join(close, "line_key", "left").select(
        F.col("line_key").alias("key"), "first", F.coalesce("earlier", "first").alias("kept"), F.col("earlier").isNotNull().cast("int").alias("word_edits")
    )
    every = found.select("doc_id", "text_key", "line_no", "line_key")
    return every.join(kept, F.col("line_key") == F.col("key")).where((F.col("word_edits") == 1) | (place != F.col("first")))


def _half_keys(min_words: int) -> Column:
    """Hashes of the first and the last words, half as many as the shorter of two close lines has; none for short lines."""

    def halves(n: str) -> list[Column]:
        size = F.expr(n)
        return [
            F.xxhash64(F.lit("first"), size, F.expr(f"substring_index(line, ' ', cast({n} as int))")),
            F.xxhash64(F.lit("last"), size, F.expr(f"substring_index(line, ' ', -cast({n} as int))")),
        ]

    keys = F.array_distinct(F.array(*halves("n_words div 2"), *halves("(n_words - 1) div 2")))
    return F.when(F.col("n_words") >= min_words, keys).alias("halves")


def _without_word(line: Column, i: Column, n_words: Column | None = None) -> Column:
    n = _n_words(line) if n_words is None else n_words
    before, after = (F.call_function("substring_index", line, F.lit(" "), c.cast("int")) for c in (i, i + 1 - n))
    return F.when(i == 0, after).when(i == n - 1, before).otherwise(F.concat(before, F.lit(" "), after))


def _one_word_apart(lines: DataFrame, first: DataFrame) -> DataFrame:
    """Lines one word away from an earlier line: ``line_key``, ``first``, ``other_key``, ``earlier``, ``grp``.

    ``first`` and ``earlier`` are the places of both. Lines of one ``grp`` are all one word apart, and
    each is returned with the earliest of them only; without a ``grp`` just the two lines are close.
    """
    halves = first.select("line_key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    open_keys = halves.join(shared, "half", "left_semi").select("line_key").distinct()
    texts = (
        lines.select(F.xxhash64("line").alias("line_key"), "line", "n_words")
        .join(open_keys, "line_key", "left_semi")
        .groupBy("line_key")
        .agg(F.first("line").alias("line"), F.first("n_words").alias("n_words"))
        .join(first.select("line_key", "first"), "line_key")
        .checkpoint()
    )
    variants = texts.withColumn("word", F.explode(F.sequence(F.lit(0), F.col("n_words").cast("int") - 1))).select(
        F.xxhash64(_without_word(F.col("line"), F.col("word"), F.col("n_words"))).alias("variant"), "word", "line_key"
    ).checkpoint()  # read three times; making a variant costs more than reading it
    # Most variants meet no other, so only those that do get the places of their lines.
    places = texts.select("line_key", "first")
    # One word replaced: the same variant at the same place.
    several = variants.groupBy("variant", "word").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    alike = variants.join(several, ["variant", "word"]).join(places, "line_key").checkpoint()
    ahead = alike.groupBy("variant", "word").agg(F.min(F.struct("first", "line_key")).alias("lead"))
    replaced = (
        alike.join(ahead, ["variant", "word"])
        .where(F.col("line_key") != F.col("lead.line_key"))
        .select("line_key", "first", F.col("lead.line_key").alias("other_key"), "word", F.xxhash64("variant", "word").alias("grp"))
    )
    # One word more: a variant of the longer line is the shorter line. The later of the two goes.
    whole = texts.select(F.col("line_key").alias("variant"), F.col("first").alias("whole_first"))
    longer = variants.join(whole, "variant").join(places, "line_key")
    inserted = longer.select(
        F.when(F.col("first") > F.col("whole_first"), F.col("line_key")).otherwise(F.col("variant")).alias("line_key"),
        F.when(F.col("first") > F.col("whole_first"), F.col("first")).otherwise(F.col("whole_first")).alias("first"),
        F.when(F.col("first") > F.col("whole_first"), F.col("variant")).otherwise(F.col("line_key")).alias("other_key"),
        F.when(F.col("first") > F.col("whole_first"), F.col("word")).otherwise(-F.col("word") - 1).alias("word"),
        F.lit(None).cast("long").alias("grp"),
    )
    # The texts themselves decide, not their hashes.
    pairs = replaced.union(inserted).join(texts.select("line_key", "line"), "line_key").join(
        texts.select(F.col("line_key").alias("other_key"), F.col("line").alias("other"), F.col("first").alias("earlier")), "other_key"
    )
    equal = (
        F.when(F.col("grp").isNotNull(), _without_word(F.col("line"), F.col("word")) == _without_word(F.col("other"), F.col("word")))
        .when(F.col("word") >= 0, _without_word(F.col("line"), F.col("word")) == F.col("other"))
        .otherwise(_without_word(F.col("other"), -F.col("word") - 1) == F.col("line"))
    )
    return pairs.where(equal).select("line_key", "first", "other_key", "earlier", "grp")


def _repeats_of_staying_lines(close: DataFrame) -> DataFrame:
    """The lines to remove, ``line_key``, with the place of the ``earlier`` line that stays.

    Lines that are close to no earlier line stay, and those close to them go. The rest is decided
    in the same way without the removed lines. Each pass decides at least the earliest line left.
    """
    removed = None
    close = close.checkpoint()
    while removed is None or not close.isEmpty():
        open_lines = close.select(F.col("line_key").alias("other_key")).distinct()
        sure = close.join(open_lines, "other_key", "left_anti").groupBy("line_key").agg(F.min("earlier").alias("earlier")).checkpoint()
        removed = sure if removed is None else removed.union(sure)
        lost = sure.select(F.col("line_key").alias("other_key"), F.lit(True).alias("lost"))
        left = close.join(sure, "line_key", "left_anti").join(lost, "other_key", "left").checkpoint()
        # Where the earliest line of a group went, the next one takes its place.
        alone = left.where("lost AND grp IS NOT NULL")
        leads = alone.groupBy("grp").agg(F.min(F.struct("first", "line_key")).alias("lead"))
        led = alone.join(leads, "grp").where("line_key != lead.line_key").select(
            "line_key", "first", F.col("lead.line_key").alias("other_key"), F.col("lead.first").alias("earlier"), "grp"
        )
        close = left.where("lost IS NULL").select(*led.columns).union(led).checkpoint()
    return removed
