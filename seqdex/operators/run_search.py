"""Find saved searches inside at-bats, and at-bats that nearly match them.

Both work on sequences written as strings (:mod:`seqdex.functions.letters`) and
compare each distinct pattern with each distinct sequence once, however many
at-bats and requests share them.  An inverted index of short runs picks the
sequences worth comparing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdex.functions.calendar import month_starts
from seqdex.functions.letters import letters
from seqdex.operators.joins import maybe_broadcast, skew_safe_join
from seqdex.operators.search import valid_requests
from seqdex.schema import AT_BAT_KEY, MAX_PATTERN_LENGTH
from seqdex.session import checkpoint_base

#: Full pitches of a pattern for each difference allowed by :func:`search_near_matches`.
PITCHES_PER_DIFFERENCE = 3


def _asked(requests: DataFrame) -> DataFrame:
    return valid_requests(requests).select("search_id", "start_date", "end_date", letters(F.col("pattern")).alias("pattern"))


def run_postings(sequences: DataFrame, lengths: range) -> DataFrame:
    """The inverted index: ``run``, its ``start`` (from 1) and the ``letters`` it occurs in, for runs of some lengths."""
    size = F.char_length("letters")
    starts = lambda n: F.when(size >= n, F.transform(
        F.sequence(F.lit(1), size - n + 1),
        lambda at: F.struct(F.substring(F.col("letters"), at, F.lit(n)).alias("run"), at.alias("start"))))
    runs = F.flatten(F.array_compact(F.array(*[starts(n) for n in lengths])))
    return sequences.select("letters", F.inline(runs))


def _answers(at_bats: DataFrame, found: DataFrame, asked: DataFrame, columns: list[str]) -> DataFrame:
    """Per request, the at-bats in its dates whose letters ``found`` has for its pattern.

    An at-bat only meets requests whose dates reach its month.  Small sides are
    broadcast; otherwise popular sequences and patterns are spread over tasks.
    """
    near = skew_safe_join(at_bats, found, ["letters"], salt_cols=AT_BAT_KEY)
    monthly = asked.withColumn("month", F.explode(month_starts(F.col("start_date"), F.col("end_date"))))
    met = skew_safe_join(near.withColumn("month", F.trunc("game_date", "MM")), monthly, ["pattern", "month"],
                         salt_cols=AT_BAT_KEY)
    return (met.where(F.col("game_date").between(F.col("start_date"), F.col("end_date")))
            .select(F.col("search_id").cast("bigint").alias("search_id"), *AT_BAT_KEY, *columns))


def _prepared(index: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """At-bats with letters, their distinct letters, the valid requests and their distinct patterns."""
    checkpoint_base(index.sparkSession)
    at_bats = index.select(*AT_BAT_KEY, "game_date", letters(F.col("pitch_sequence")).alias("letters")).checkpoint()
    asked = _asked(requests).checkpoint()
    return at_bats, at_bats.select("letters").distinct(), asked, asked.select("pattern").distinct()


def search_pitch_runs(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request, the at-bats in its dates that hold its pattern anywhere, as consecutive pitches.

    ``first_position`` is where it first starts, from 1, and ``occurrences`` the
    number of places where it starts, overlapping ones included.
    """
    at_bats, sequences, asked, patterns = _prepared(index, requests)
    wanted, _ = maybe_broadcast(patterns.withColumnRenamed("pattern", "run"))
    found = (run_postings(sequences, range(1, MAX_PATTERN_LENGTH + 1)).join(wanted, "run", "left_semi")
             .groupBy(F.col("run").alias("pattern"), "letters")
             .agg(F.min("start").alias("first_position"), F.count(F.lit(1)).cast("int").alias("occurrences")).checkpoint())
    return _answers(at_bats, found, asked, ["first_position", "occurrences"])


def _segments(pattern: Column, differences: Column) -> Column:
    """A pattern cut into one more segments than the differences allowed, as ``(run, start)``."""
    parts, size = differences + 1, F.char_length(pattern)
    edge = lambda i: F.floor(size * i / parts).cast("int")
    return F.transform(F.sequence(F.lit(0), differences), lambda i: F.struct(
        F.substring(pattern, edge(i) + 1, edge(i + 1) - edge(i)).alias("run"), (edge(i) + 1).alias("start")))


def search_near_matches(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request, the at-bats in its dates that nearly have its pattern.

    ``differences`` counts the pitches to replace, insert or remove; one is allowed for
    each three full pitches of the pattern.  With k allowed, one of k + 1
    segments of the pattern must occur unchanged, at most k places from its own.  So
    only sequences that share such a segment, and whose length fits, are compared.
    """
    at_bats, sequences, asked, patterns = _prepared(index, requests)
    allowed = F.floor(F.char_length("pattern") / PITCHES_PER_DIFFERENCE).cast("int")
    around = lambda column: F.explode(F.sequence(F.col(column) - F.col("allowed"), F.col(column) + F.col("allowed")))
    segments = (patterns.withColumn("allowed", allowed)
                .select("pattern", "allowed", F.inline(_segments(F.col("pattern"), F.col("allowed"))))
                .withColumn("size", F.char_length("pattern"))
                .withColumn("start", around("start")).withColumn("size", around("size")))
    # Segments have up to three pitches, as patterns have up to ten.
    postings = run_postings(sequences, range(1, PITCHES_PER_DIFFERENCE + 1)).withColumn("size", F.char_length("letters"))
    pairs = (skew_safe_join(postings, segments, ["run", "start", "size"]).select("pattern", "letters", "allowed").distinct())
    found = (pairs.select("pattern", "letters", F.levenshtein("pattern", "letters").alias("differences"), "allowed")
             .where("differences <= allowed").drop("allowed").checkpoint())
    return _answers(at_bats, found, asked, ["differences"])
