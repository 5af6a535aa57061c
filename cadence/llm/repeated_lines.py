"""Removing lines that repeat an earlier line of the corpus, exactly or but for a small edit.

The edit is one word in a long line and one character in a short one, where another word would
make another line.  Near lines meet in a deletion neighbourhood: two lines one word apart become
equal when that word is left out, so each line offers its hash without each of its words.  Only
lines that share half of their words with another line can have such a neighbour, and only they
are expanded.  Short lines go the same way with characters in place of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.stored import stored

_SPACES = " \t\n\u000b\f\r"


def _numbered(docs: DataFrame) -> DataFrame:
    """The lines that hold a word, numbered in the order of the table."""
    return (docs.select(F.monotonically_increasing_id().alias("doc"), "text")
            .select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .withColumn("line_id", F.monotonically_increasing_id())
            .where(F.trim("line", F.lit(_SPACES)) != ""))


def _parts(line: Column, least_words: int) -> Column:
    """The words of a long line, the characters of a short one."""
    words = F.split(line, " ")
    # Two parts in front keep short lines apart from long ones and from those with other numbers.
    digits = F.concat(F.lit("\n"), F.trim(F.regexp_replace(line, "[^0-9]+", " ")))
    return F.when(F.size(words) >= least_words, words).otherwise(F.concat(F.array(digits, digits), F.split(line, "")))


def _halves(words: Column) -> Column:
    """Hashes of the first and last half, as cut for this length and for one word more."""
    size = F.size(words)
    return F.array_distinct(F.flatten(F.transform(
        F.array(F.floor(size / 2), F.floor((size + 1) / 2)),
        lambda half: F.array(F.xxhash64(F.lit(0), F.slice(words, F.lit(1), half)),
                             F.xxhash64(F.lit(1), F.slice(words, size - half + 1, half))))))


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether one changed, added or missing word turns the first array of words into the second."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    same = F.zip_with(short, long, lambda x, y: x.eqNullSafe(y))
    first = F.array_position(same, False).cast("int")  # the first place that differs
    rest = F.slice(long, first + 1, F.size(long))
    changed = rest == F.slice(short, first + 1, F.size(long))
    added = rest == F.slice(short, first, F.size(long))
    return F.when(F.size(a) == F.size(b), (first == 0) | changed).otherwise(
        (F.size(long) == F.size(short) + 1) & ((first == 0) | added))


def _variants(texts: DataFrame) -> DataFrame:
    """``variant``, ``line_id`` and ``side``: hashes of each line whole and without each of its words.

    Lines of equal length meet where the same word is left out of both (side 0); others where the
    longer one without a word (1) is the whole shorter one (2).  A line's hash is the sum of hashes
    of its words and their places, so leaving a word out takes its hash away and moves the later
    ones up by a place.  Running sums give both, and the work grows with the words of a line.
    """
    # Forty bits each, so that no sum overflows, and two such sums to tell lines apart.
    code = lambda half, place: F.shiftright(F.xxhash64(F.lit(half), "word", place), 24)
    words = (texts.repartition("line_id").select("line_id", F.size("words").alias("size"), F.posexplode("words").alias("i", "word"))
             .select("line_id", "size", "i", *[code(h, F.col("i")).alias(f"here_{h}") for h in (0, 1)],
                     *[code(h, F.col("i") - 1).alias(f"moved_{h}") for h in (0, 1)]))
    line = Window.partitionBy("line_id").orderBy("i")
    all_of = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = words.select("line_id", "size", "i", *[column for h in (0, 1) for column in (
        F.col(f"here_{h}"), F.sum(f"here_{h}").over(all_of).alias(f"whole_{h}"),
        (F.sum(F.col(f"here_{h}") - F.col(f"moved_{h}")).over(upto) - F.col(f"here_{h}")
         + F.sum(f"moved_{h}").over(all_of)).alias(f"without_{h}"))])
    sides = [F.xxhash64("size", "i", *[F.col(f"whole_{h}") - F.col(f"here_{h}") for h in (0, 1)]),
             F.xxhash64(F.col("size") - 1, "without_0", "without_1"),
             F.when(F.col("i") == 0, F.xxhash64("size", "whole_0", "whole_1"))]
    return (summed.select("line_id", F.posexplode(F.array(*sides)).alias("side", "variant"))
            .where("variant is not null").select("variant", "line_id", "side"))


def _earlier_neighbours(lines: DataFrame, uses: DataFrame, firsts: DataFrame, least_words: int) -> DataFrame:
    """The first uses of lines that are one word or character apart from a line used earlier."""
    halves = uses.select("key", F.explode("halves").alias("half")).distinct()
    shared = halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    possible = (halves.join(stored(shared.select("half"), "shared-halves"), "half").select("key").distinct()
                .join(firsts, "key").select(F.col("first").alias("line_id")))
    texts = stored(lines.select("line_id", "line").join(possible, "line_id")
                   .select("line_id", _parts(F.col("line"), least_words).alias("words")), "possible-lines")

    variants = stored(_variants(texts), "variants")
    earliest = lambda side: F.min(F.when(F.col("side") == side, F.col("line_id")))
    met = (variants.groupBy("variant").agg(earliest(0).alias("e0"), earliest(1).alias("e1"),
                                           earliest(2).alias("e2"), F.count("*").alias("n")).where("n > 1"))
    partner = F.when(F.col("side") == 0, F.col("e0")).when(F.col("side") == 1, F.col("e2")).otherwise(F.col("e1"))
    pairs = (variants.join(stored(met, "met"), "variant").withColumn("partner", partner)
             .where("partner < line_id").select("line_id", "partner").distinct())
    other = texts.select(F.col("line_id").alias("partner"), F.col("words").alias("other"))
    return (pairs.join(texts, "line_id").join(other, "partner")
            .where(one_word_apart(F.col("words"), F.col("other"))).select("line_id").distinct())


def drop_repeated_lines(docs: DataFrame, least_words: int = 10, least_characters: int = 20) -> DataFrame:
    """``record`` (a struct of the input's columns, the text without repeats) and ``removed_lines``.

    A line goes when an earlier line, in the order in which Spark reads the table, equals it or is
    one changed, added or missing word away.  Of lines with fewer than ``least_words`` words, those
    of ``least_characters`` or more may differ by one character other than a digit.  Lines without a word always stay, as do null
    texts.  Every input row is returned, also one left without lines; ``docs`` must give the same
    rows in the same order when it is read again, as a stored table does.
    """
    lines = _numbered(docs)
    long = (F.size(F.split("line", " ")) >= least_words) | (F.length("line") >= least_characters)
    # Within an array of one, so that a line is taken apart once and not at each use of its parts.
    halves = F.transform(F.array(_parts(F.col("line"), least_words)), _halves)[0]
    uses = stored(lines.select(F.xxhash64("line").alias("key"), "line_id", "doc", "at",
                               F.when(long, halves).alias("halves")), "lines")
    firsts = stored(uses.groupBy("key").agg(F.min("line_id").alias("first"), F.count("*").alias("n")), "first-lines")
    near = stored(_earlier_neighbours(lines, uses, firsts, least_words), "near-lines")
    repeated = uses.join(firsts.where("n > 1"), "key").where("line_id <> first").select("doc", "at")
    gone = (repeated.union(uses.join(near, "line_id").select("doc", "at"))
            .groupBy("doc").agg(F.collect_set("at").alias("gone"))
            .withColumnRenamed("doc", "gone_doc"))
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.struct("*").alias("record"))
    parts = F.split("record.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("record.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n"))
    return rows.join(gone, F.col("doc") == F.col("gone_doc"), "left").select(
        F.col("record").withField("text", text).alias("record"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("removed_lines"))
