"""Runs of words that occur in more than one place, wherever they begin and end.

A run is ``length`` or more words in a row.  Line breaks and other white space
between the words don't matter, nor does what surrounds the run.

1. *Mark.*  Of all half-length word sequences inside a window of ``length``
   words, the one with the smallest hash marks the window.  Equal windows have
   equal marks, so a window whose mark occurs once is not repeated.
2. *Match.*  Neighbouring windows with one repeated mark form a block, which is
   one row however many windows it has.  Equal blocks hold equal windows, and
   different blocks can only share windows that have the same mark in the same
   place.  Where they do, one copy of each block lists its windows, and the first
   place of each window is found among these.  Every later place of it is a copy.
3. *Join.*  What a block's windows copy is told to all places of the block, and
   stretches that follow one another are joined into the exact run.
"""

from __future__ import annotations

from collections.abc import Iterator
from re import compile as pattern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unravel.llm.frames import joined_evenly, key_table, may_hold, narrow, stored
from unravel.llm.words import BETWEEN_SPACES, U64, mixed, runs, word_hashes

#: Texts hashed together.
TEXTS_AT_ONCE = 200
#: A place is one number that grows with the word's index: its line, the index, and whether the window leaves the line.
_LINE, _WORD = 33, 1
_WORDS = pattern(r"[^\x20\x09-\x0D]+")


def _over(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of the ``width`` values from each position on."""
    pick, done = np.minimum if least else np.maximum, 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def window_marks(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of ``length`` words begin that lie inside one text, the mark of each, and the hashes that marks are chosen from.

    ``at``: where each text's words begin, and the end of the last.
    """
    half = (length + 1) // 2
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, U64)
    ends = np.repeat(at[1:], np.diff(at))
    begins = np.flatnonzero(np.arange(len(words)) + length <= ends)
    halves = runs(words, half)
    return begins, _over(halves, length - half + 1, True)[begins], halves


def repeated_marks(texts: DataFrame, length: int) -> DataFrame:
    """(mark): the marks that occur more than once in the texts."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                words, at = word_hashes(batch.column(0).slice(start, TEXTS_AT_ONCE), BETWEEN_SPACES)
                begins, marks, halves = window_marks(words, at, length)
                if not len(begins):
                    continue
                # A mark serves neighbouring windows; it is listed once for each place that it has in the text.
                more = length // 2
                reach = np.zeros(len(halves) + more, U64)
                reach[begins + more] = marks
                places = np.flatnonzero(_over(reach, more + 1, False) == halves)
                yield pa.RecordBatch.from_arrays([pa.array(halves[places].view(np.int64))], names=["mark"])

    marks = texts.select("text").mapInArrow(mark, "mark long")
    return stored(marks.groupBy("mark").agg(F.count("*").alias("rows")).where("rows > 1").select("mark"), "repeated-marks")


def repeated_blocks(texts: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """(block, id, source, place, mark, n, offsets, windows): neighbouring windows of one line with the same repeated mark.

    The texts stay where they are: every task looks its marks up in a small
    table.  That lets a few marks through that occur once, whose blocks have no
    copies.

    ``block`` tells different blocks apart and ``place`` is that of the first
    window.  The other columns are null where the same task has listed an equal
    block already: the mark, the number of windows, one bit for each distance
    from a window's begin to its mark, and the windows' hashes.  No bit is set
    if the distances don't tell the windows apart, or don't fit.
    """
    span = length - (length + 1) // 2 + 1
    table = texts.sparkSession.sparkContext.broadcast(key_table(marks))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                lines = pc.split_pattern(part.column(2).fill_null("").cast(pa.large_string()), "\n")
                of_text = lines.offsets.to_numpy() - lines.offsets[0].as_py()
                words, line_at = word_hashes(lines.flatten(), BETWEEN_SPACES)
                at = line_at[of_text]
                begins, marks, halves = window_marks(words, at, length)
                repeated = may_hold(table.value, marks)
                begins, marks = begins[repeated], marks[repeated]
                if not len(begins):
                    continue
                line = np.searchsorted(line_at, begins, "right") - 1
                leaves = begins + length > line_at[line + 1]
                changes = (begins[1:] != begins[:-1] + 1) | (marks[1:] != marks[:-1]) | (line[1:] != line[:-1]) | (leaves[1:] != leaves[:-1])
                first = np.flatnonzero(np.append(True, changes))
                # No block has more than ``length`` windows, so its first and last one hold all its words.
                within = np.arange(len(begins)) - np.repeat(first, np.diff(np.append(first, len(begins))))
                first = np.flatnonzero(within % length == 0)
                after = np.append(first[1:], len(begins))

                hashes = runs(words, length)[begins]
                block = mixed(mixed(hashes[first]) + hashes[after - 1] + (after - first).astype(U64)).view(np.int64)
                windows = []
                for name, a, b in zip(block.tolist(), first.tolist(), after.tolist()):
                    windows.append(None if name in seen else hashes[a:b].view(np.int64))
                    seen.add(name)
                known = np.array([w is None for w in windows])
                count = after - first
                farthest = halves[begins[first][:, None] + np.arange(span)].argmin(axis=1)
                # A mark that occurs again inside a block serves more windows than lie before it.
                plain = (count <= farthest + 1) & (span < 64)
                ones = (U64(1) << np.where(plain, count, 0).astype(U64)) - U64(1)
                offsets = ones << np.where(plain, farthest + 1 - count, 0).astype(U64)
                text = np.searchsorted(at, begins[first], "right") - 1
                id_, source = (part.column(i).take(pa.array(text)) for i in range(2))
                place = (line[first] - of_text[text] << _LINE) + (begins[first] - at[text] << _WORD) + leaves[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block), id_, source, pa.array(place), pa.array(marks[first].view(np.int64), mask=known),
                        pa.array(count, pa.int64(), mask=known), pa.array(offsets.view(np.int64), mask=known), pa.array(windows, pa.list_(pa.int64())),
                    ],
                    names=["block", "id", "source", "place", "mark", "n", "offsets", "windows"],
                )

    schema = "block long, id long, source long, place long, mark long, n long, offsets long, windows array<long>"
    return stored(texts.select("id", "source", "text").mapInArrow(match, schema), "run-blocks")


def copied_stretches(blocks: DataFrame) -> DataFrame:
    """(block, rows, first_source, at, n, first_word): windows ``at`` and the next of a block that have other places, and where the first ones are.

    ``rows`` is the number of places of the block.  Blocks share no window if
    their marks differ or if no two windows of one mark have it at the same
    distance; then all windows of a block have their first place in its first one.
    """
    place = F.struct("id", "source", "place")
    each = blocks.groupBy("block").agg(
        F.min(place).alias("own"), (F.min(place) != F.max(place)).alias("again"), F.count("*").alias("rows"),
        F.max("mark").alias("mark"), F.max("n").alias("n"), F.max("offsets").alias("offsets"),
    )
    each = stored(each, "distinct-blocks")
    shared = F.sum("n") != F.bit_count(F.bit_or("offsets"))
    marks = each.groupBy("mark").agg(F.count("*").alias("blocks"), shared.alias("shared"))
    marked = stored(joined_evenly(each.drop("offsets"), marks, ["mark"], "blocks"), "compared-blocks")
    whole = marked.where("again and not shared").select(
        "block", "rows", F.col("own.source").alias("first_source"), F.lit(0).alias("at"), "n", _word(F.col("own.place")).alias("first_word")
    )

    unsure = marked.where("shared").select("block", "own", "again", "rows")
    table = blocks.sparkSession.sparkContext.broadcast(key_table(unsure.select("block")))

    @F.arrow_udf("boolean")
    def may_be_unsure(blocks: pa.Array) -> pa.Array:
        return pa.array(may_hold(table.value, blocks.to_numpy()))

    # Windows take the most room, so those of other blocks are left out before the join.
    listed = blocks.where("windows is not null").select("block", "windows").where(may_be_unsure("block")).join(narrow(unsure), "block")
    listed = listed.groupBy("block", "own", "again", "rows").agg(F.first("windows").alias("windows"))
    windows = stored(listed.select("block", "own", "again", "rows", F.posexplode("windows").alias("at", "window")), "run-windows")
    there = F.struct("own.id", "own.source", (F.col("own.place") + F.shiftleft(F.col("at").cast("long"), _WORD)).alias("place"))
    first = windows.groupBy("window").agg(F.min(there).alias("first"), F.max("again").alias("more"), F.count("*").alias("blocks")).where("more or blocks > 1")
    found = joined_evenly(windows.select("block", "rows", "at", "window"), first.drop("more"), ["window"], "blocks")
    placed = found.select("block", "rows", "at", F.col("first.source").alias("first_source"), _word(F.col("first.place")).alias("first_word"))
    shifted = placed.withColumn("shift", F.col("first_word") - F.col("at"))
    step = F.col("at") - F.row_number().over(Window.partitionBy("block", "first_source", "shift").orderBy("at"))
    joined = shifted.withColumn("step", step).groupBy("block", "rows", "first_source", "shift", "step")
    joined = joined.agg(F.min("at").alias("at"), F.count("*").alias("n"), F.min("first_word").alias("first_word")).drop("shift", "step")
    return whole.unionByName(joined)


def _word(place: Column) -> Column:
    """The index of a place's word in its text."""
    return F.shiftright(place, _WORD).bitwiseAND(F.lit((1 << _LINE - _WORD) - 1))


def shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` words or more that has a copy, for (id, source, text) rows.

    Columns: id, source, ``paragraph`` (line of its first word), ``word`` (index
    of that word in the text), ``n_words``, ``one_line`` (it doesn't leave that
    line), ``group_id`` and ``removed``, false for the first copy by id, source
    and word.  ``source`` tells texts apart; rows that share it are one text.
    Copies that overlap their first one, as in one word said over and over, are
    part of it.
    """
    blocks = repeated_blocks(texts, repeated_marks(texts, length), length)
    stretches = stored(copied_stretches(blocks), "copied-stretches")

    placed = joined_evenly(blocks.select("block", "id", "source", "place"), stretches, ["block"], "rows").withColumn("place", F.col("place") + F.shiftleft(F.col("at").cast("long"), _WORD))
    placed = placed.withColumn("word", _word(F.col("place"))).withColumn("after", F.col("word") + F.col("n"))
    apart = (F.col("source") != F.col("first_source")) | (F.col("word") >= F.col("first_word") + length)
    placed = placed.withColumn("removed", apart).where(apart | (F.col("word") == F.col("first_word")))

    order = Window.partitionBy("source", "first_source", "removed").orderBy("word")
    reached = F.max("after").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = placed.withColumn("begins", F.coalesce(F.col("word") > reached, F.lit(True)).cast("int"))
    joined = begins.withColumn("run", F.sum("begins").over(order)).groupBy("source", "first_source", "removed", "run").agg(
        F.min("id").alias("id"),
        F.min("word").alias("word"), (F.max("after") - 1 - F.min("word") + length).alias("n_words"), F.min_by("first_word", "word").alias("first_word"),
        F.shiftright(F.min("place"), _LINE).cast("int").alias("paragraph"),
        ((F.max(F.col("place").bitwiseAND(F.lit(1))) == 0) & (F.shiftright(F.min("place"), _LINE) == F.shiftright(F.max("place"), _LINE))).alias("one_line"),
    )
    joined = stored(joined.drop("run"), "joined-runs")

    firsts = joined.groupBy("first_source").agg(F.collect_list(F.when(~F.col("removed"), F.col("word"))).alias("begins"), F.count("*").alias("rows"))
    begin = F.array_max(F.filter("begins", lambda b: b <= F.col("first_word")))
    grouped = joined_evenly(joined, firsts, ["first_source"], "rows").withColumn("group_id", F.xxhash64("first_source", begin))
    return grouped.select("id", "source", "paragraph", "word", "n_words", "one_line", "group_id", "removed")


def without_words(text: str, lines: set[int], cuts: list[tuple[int, int]]) -> str:
    """``text`` without these lines and these runs of words (first word, number of words).

    Lines that lose all their words go, as do empty lines inside a run; the
    white space between the words that stay is kept.
    """
    gone: set[int] = set()
    inside: set[int] = set()
    for word, n in cuts:
        gone.update(range(word, word + n))
        inside.update(range(word + 1, word + n))
    out, at = [], 0
    for k, line in enumerate(text.split("\n")):
        spans = [m.span() for m in _WORDS.finditer(line)]
        own = [at + i in gone for i in range(len(spans))]
        blank_inside = not spans and at in inside
        at += len(spans)
        if k in lines or blank_inside or own and all(own):
            continue
        if any(own):
            ends = [s for s, _ in spans[1:]] + [len(line)]
            kept = line[: spans[0][0]] + "".join(line[s:e] for (s, _), e, cut in zip(spans, ends, own) if not cut)
            line = kept.rstrip(" \t\r\v\f") if own[-1] else kept
        out.append(line)
    return "\n".join(out)
