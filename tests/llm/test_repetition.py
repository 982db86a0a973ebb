"""Common lines, repeated phrases and whitening, against plain versions of their definitions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from unravel.llm import common_lines, repetitions, whitening

SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def texts_without_common_lines(rows, min_chars=40, min_documents=5):
    key = lambda line: lower_ascii(line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    gone = lambda i, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_documents and max(holders[key(line)]) != i
    return [(i, None if text is None else "\n".join(line for line in text.split("\n") if not gone(i, line))) for i, text in rows]


def test_common_lines_match_a_plain_count(spark):
    rng = random.Random(4)
    shared = ["This line is shared by many of the texts here, %d" % k for k in range(6)] + ["é" * 40, "é" * 39, "x" * 39, "short"]
    edited = lambda line: rng.choice(["", " ", "\t\x0b", "\r"]) + rng.choice([line, line.upper() if line.isascii() else line]) + rng.choice(["", "  ", "\x0c"])
    rows = []
    for i in range(60):
        lines = [edited(rng.choice(shared)) for _ in range(rng.randint(0, 8))] + ["own line of text number %d, which nobody else has" % i] * rng.randint(0, 7)
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += [(60, None), (61, ""), (62, "\n\n"), (59, shared[0] + "\nof the same id"), (None, shared[0] + "\n" + shared[1]), (None, shared[0]), (63, (shared[1] + "\n") * 3000 + "end"), rows[5]]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], "doc_id long, text string, source string, gone int").repartition(5)
    found = common_lines.without_common_lines(docs)
    assert found.columns == docs.columns
    order = lambda pairs: sorted(pairs, key=repr)
    assert order((r.doc_id, r.text) for r in found.collect()) == order(texts_without_common_lines(rows))
    assert common_lines.without_common_lines(docs.limit(0)).count() == 0


def runs_by_definition(words, min_words=12):
    """(start, length, period) of every stretch that can't be extended, trying every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(min_words, 2 * q):
                found.setdefault((i, end + q), q)
            i = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


@pytest.mark.parametrize("min_words", [2, 12])
def test_runs_match_the_definition(min_words):
    rng = random.Random(9)
    for _ in range(3000):
        letters = rng.choice([1, 2, 2, 3, 5])
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 80))]
        if words and rng.random() < 0.5:
            at, phrase = rng.randrange(len(words)), [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
            words[at:] = [phrase[i % len(phrase)] for i in range(len(words) - at)]
        found = list(zip(*(x.tolist() for x in repetitions.word_runs(np.array(words, np.int64), min_words))))
        assert found == runs_by_definition(words, min_words)


def test_repeated_phrases_of_texts(spark):
    rng = random.Random(2)
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a " * 11), (5, "a\tb\n" * 6 + "a"), (6, "One two three. " * 5000 + "end"), (7, "no phrase is said twice here"), (8, "A a " * 8)]
    rows += [(10 + k, " ".join(rng.choice("ab") for _ in range(rng.randint(1, 60)))) for k in range(80)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows + rows[:5]], "doc_id long, text string, found string").repartition(3)
    digests = {r.doc_id: r for r in repetitions.run_digests(docs).collect()}
    shorter = {r.doc_id: r.text for r in repetitions.without_repetitions(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 15000, 3)] if i == 6 else runs_by_definition(words)
        kept = " ".join(w for at, w in enumerate(words) if not any(s + q <= at < s + n for s, n, q in runs))
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        milli = 1000 * top[1] // top[2] if runs else None
        listed = "".join("%d,%d,%d\n" % r for r in runs)
        assert tuple(digests[i]) == (i, len(runs), *top, milli, sha(listed), sha(kept))
        assert shorter[i] == (kept if runs else text)
    assert repetitions.run_digests(docs.limit(0)).count() == 0


def test_rank_one_updates_match_a_full_decomposition():
    rng = np.random.default_rng(3)
    for _ in range(60):
        d = int(rng.integers(1, 20))
        values, basis, scatter = np.zeros(d), np.eye(d), np.zeros((d, d))
        for _ in range(int(rng.integers(1, 50))):
            row = rng.normal(size=d) * 10.0 ** rng.integers(-6, 3)
            row = np.round(row) if rng.random() < 0.3 else row
            scatter += np.outer(row, row)
            values, basis = whitening.rank_one_update(values, basis, row)
        assert np.abs(basis * values @ basis.T - scatter).max() <= 1e-12 * max(np.abs(scatter).max(), 1e-300)
        assert np.abs(basis.T @ basis - np.eye(d)).max() < 1e-12


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(8)
    data = np.round(rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9)) * 20) + 1e6
    data[100:400] = data[100]
    odd = [None, [], [1.0], [None] + [1.0] * 8, [float("nan")] * 9, [float("inf")] * 9]
    rows = [(i, v, "kept") for i, v in enumerate(data.tolist() + odd)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, at string").repartition(20)
    found = whitening.component_scores(docs, components=5).toPandas()
    centred = data - data.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(data))
    assert len(found) == 700 * 5 and set(found.n) == {700}
    for k in range(1, 6):
        own = found[found.component == k].sort_values("vec_id")
        want = centred @ vectors[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(own.whitened - want).max(), np.abs(own.whitened + want).max()) < 1e-8
        assert np.allclose(own.explained, values[-k] / values.sum(), rtol=1e-9)
    exact = [sum((700 * int(x) - int(s)) ** 2 for x, s in zip(v, data.sum(0))) for v in data]
    assert own.deviation.tolist() == exact
    assert found.identity_error.max() < 1e-9
    whole = whitening.whitened(docs, whitening.fit(whitening.same_length(docs).select("embedding"), 5), into="white")
    assert sorted(r.vec_id for r in whole.where("white is null").collect()) == list(range(700, 706))


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    assert whitening.component_scores(same).count() == 0
    assert whitening.component_scores(same.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [0.0, 1.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    assert [abs(r.whitened) for r in whitening.component_scores(line).where(F.col("component") == 1).collect()] == pytest.approx([1, 1])
