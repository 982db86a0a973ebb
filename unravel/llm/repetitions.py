"""Stretches of words that repeat themselves at once, such as a phrase said over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that holds at least two periods and can't be extended on either side.  Runs are
found with a dictionary of basic factors, in O(n log n) for n words:

1. *Names.*  For each power of two L, every sequence of L words that occurs
   again in its text gets a number; equal sequences get equal numbers.  Those of
   length 2L are named by pairs of those of length L.
2. *Proposals.*  Occurrences of one sequence that follow each other within L/2
   form an arithmetic progression (a chain).  A run with L <= q < 2L holds a
   sequence and its copy q words on, of which the first ends a chain or the
   second begins one, at most three chains apart.  Such pairs propose q.
3. *Extension.*  Each proposal is extended to both sides by comparing names, from
   the longest sequences to single words.  Equal stretches keep their smallest period.

Texts are worked on together, in blocks; a name never occurs in two texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unravel.llm.frames import unused

MIN_WORDS = 12
#: Words of texts that are worked on together; a longer text is a block of its own.
BLOCK_WORDS = 1 << 18
RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def named(keys: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the keys that occur more than once.

    Returns their positions grouped by key in ascending order, each one's number,
    and the numbers of all ``n`` positions (-1: not repeated).
    """
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    change = ranked[1:] != ranked[:-1]
    first, last = np.append(True, change)[: len(keys)], np.append(change, True)[-len(keys) :]
    repeated = ~(first & last)
    places, numbers = at[order[repeated]], np.cumsum(first)[repeated].astype(np.int32)
    every = np.full(n, -1, np.int32)
    every[places] = numbers
    return places, numbers, every


def proposals(places: np.ndarray, numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(begin, period) pairs with ``length`` <= period < 2 * ``length`` from the occurrences of sequences of ``length`` words."""
    follows = (numbers[1:] == numbers[:-1]) & (2 * (places[1:] - places[:-1]) <= length)
    begins = np.append(True, ~follows)
    chain = np.cumsum(begins) - 1
    heads, tails = np.flatnonzero(begins), np.flatnonzero(np.append(~follows, True))
    found = []
    for away in (1, 2, 3):
        own = np.flatnonzero(chain + away < len(heads))
        other = heads[chain[own] + away]
        found.append((own, other))
        own = np.flatnonzero(chain >= away)
        found.append((tails[chain[own] - away], own))
    a, b = (np.concatenate(side) for side in zip(*found))
    period = places[b] - places[a]
    fits = (numbers[a] == numbers[b]) & (period >= length) & (period < 2 * length)
    return places[a[fits]], period[fits]


def word_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run in ``words``, by start and period; a number there must not occur in two texts."""
    n = len(words)
    levels: list[np.ndarray] = []
    begin, period = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    keys, at = words.astype(np.int64), np.arange(n)
    while len(keys):
        places, numbers, every = named(keys, at, n)
        if not len(places):
            break
        length = 1 << len(levels)
        levels.append(every)
        a, q = proposals(places, numbers, length)
        begin.append(a)
        period.append(q)
        at = np.flatnonzero((every[:-length] >= 0) & (every[length:] >= 0))
        keys = every[at].astype(np.int64) << 32 | every[at + length]
    a, q = np.concatenate(begin), np.concatenate(period)
    # Of neighbouring proposals of one period, which lie in the same run, the first is enough.
    order = np.lexsort((a, q))
    a, q = a[order], q[order]
    fresh = np.append(True, (q[1:] != q[:-1]) | (a[1:] > a[:-1] + 1))[: len(a)]
    a, q = a[fresh], q[fresh]

    start, end = a.copy(), a + q
    for level in range(len(levels) - 1, -1, -1):
        length, every = 1 << level, levels[level]
        ahead = np.minimum(end, n - 1)
        same = (end + length <= n) & (every[ahead] >= 0) & (every[ahead - q] == every[ahead])
        end += np.where(same, length, 0)
        behind = np.maximum(start - length, 0)
        same = (start >= length) & (every[behind] >= 0) & (every[behind] == every[behind + q])
        start -= np.where(same, length, 0)
    long = end - start >= np.maximum(min_words, 2 * q)
    start, end, q = start[long], end[long], q[long]
    order = np.lexsort((q, end, start))
    start, end, q = start[order], end[order], q[order]
    least = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(q)]
    start, end, q = start[least], end[least], q[least]
    order = np.lexsort((q, start))
    return start[order], (end - start)[order], q[order]


def _block(texts: list[list[bytes]], min_words: int) -> list[tuple[list[dict], bytes]]:
    """Each text's runs, and its words without the repeated ones."""
    at = np.cumsum([0, *map(len, texts)])
    codes = pa.array([w for words in texts for w in words], pa.large_binary()).dictionary_encode().indices.to_numpy()
    text_of = np.repeat(np.arange(len(texts)), np.diff(at))
    start, length, period = word_runs(text_of << 32 | codes, min_words)
    bounds = np.searchsorted(start, at)
    out = []
    for k, words in enumerate(texts):
        own = slice(bounds[k], bounds[k + 1])
        runs = [{"start": s - int(at[k]), "length": n, "period": q} for s, n, q in zip(start[own].tolist(), length[own].tolist(), period[own].tolist())]
        if runs:
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, [r["start"] + r["period"] for r in runs], 1)
            np.add.at(edges, [r["start"] + r["length"] for r in runs], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
        out.append((runs, b" ".join(words)))
    return out


def repetitions(text: Column, min_words: int = MIN_WORDS) -> Column:
    """A text's number of words, its runs, and the text with only the first period of each run.

    Words are what ASCII white space separates, compared exactly and numbered
    from 0.  ``runs`` are ordered by start, then period.  ``collapsed`` joins the
    words that stay by one space.  A null text counts as empty: no words, no runs.
    """

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        rows: list[dict] = []
        waiting: list[list[bytes]] = []

        def flush() -> None:
            for words, (runs, collapsed) in zip(waiting, _block(waiting, min_words)):
                rows.append({"n_words": len(words), "runs": runs, "collapsed": collapsed.decode()})
            waiting.clear()

        size = 0
        for text in texts.cast(pa.large_binary()):
            words = (text.as_py() or b"").split()
            if waiting and size + len(words) > BLOCK_WORDS:
                flush()
                size = 0
            waiting.append(words)
            size += len(words)
        if waiting:
            flush()
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]))

    return find(text.cast("string"))


def without_repetitions(docs: DataFrame, text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each run of repeated words cut down to its first period.

    Every row and column stays, null texts stay null, and texts without a run keep their white space.
    """
    found = unused(docs, "found")
    marked = docs.withColumn(found, repetitions(F.col(text_column), min_words))
    return marked.withColumn(text_column, F.when(F.size(F.col(found)["runs"]) > 0, F.col(found)["collapsed"]).otherwise(F.col(text_column))).select(docs.columns)


def run_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per row: the number of runs, the longest one (ties: smallest start, then period), and digests of all runs and of the collapsed text."""
    found = docs.select(F.col(id_column), repetitions(F.col(text_column), min_words).alias("found")).select(id_column, "found.runs", "found.collapsed")
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    rows = found.select(id_column, F.size("runs").cast("long").alias("n_runs"), top.alias("top"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("top.length"), -F.col("top.shorter")
    return rows.select(
        id_column, "n_runs", (-F.col("top.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * top.length div -top.shorter").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
