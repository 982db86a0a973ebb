"""Near-duplicate documents and repeated passages, against comparisons of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from unravel.llm import frames, links, passages, runs, set_join
from unravel.llm.words import mixed, outline

WORDS = [f"w{i}" for i in range(400)]


def shingles(text):
    """A text's five-word shingles, by the plain definition."""
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def groups_by_all_pairs(sets):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            shared = len(sets[i] & sets[j])
            if j < i and shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: a large group of edited copies, exact copies, a shared line, and odd rows."""
    rng = random.Random(7)
    base = rng.choices(WORDS, k=120)
    rows = []
    for i in range(60):
        text = list(base)
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(120)] = rng.choice(WORDS)
        rows.append((i, " ".join(text)))
    line = " ".join(WORDS[:12])
    rows += [(100 + i, line + "\n" + " ".join(rng.choices(WORDS, k=rng.randint(1, 90)))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "Two Words"), (204, "two\twords"), (205, "two"), (206, rows[70][1]), (207, "é ü"), (208, "É ü")]
    return rows


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(map(tuple, links.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_outlines_never_rule_out_a_link(spark):
    rng = random.Random(5)
    rows = []
    for size in (1, 5, 60, 900, 5000):
        for edits in (0, 0.05, 0.1, 0.12, 0.5):
            a = np.array([rng.getrandbits(64) for _ in range(size)], np.uint64)
            b = np.concatenate([a[int(size * edits) :], np.array([rng.getrandbits(64) for _ in range(int(size * edits))], np.uint64)])
            shared = len(set(a.tolist()) & set(b.tolist()))
            rows.append((size, outline(a).tolist(), outline(b).tolist(), 100 * shared >= 80 * (2 * size - shared)))
    rows.append((3, None, rows[0][1], False))
    n = F.col("n")
    found = spark.createDataFrame(rows, "n long, a array<long>, b array<long>, linked boolean").select(
        "n", "a", "linked", links.outlines_allow(n, F.col("a"), n, F.col("b"), 80).alias("allowed")
    ).collect()
    assert all(r.allowed for r in found if r.linked or r.a is None)
    assert not found[14].allowed


def test_groups_match_all_pairs(spark, copies):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in copies], "doc_id long, text string, id string, n long").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similarity_groups(docs).collect()}
    sets = {i: shingles(t) for i, t in copies}
    expected = groups_by_all_pairs(sets)
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}


def test_one_of_each_group_and_repeated_ids(spark, copies):
    extra = [(200, None), (0, copies[0][1]), (None, "no id here"), (None, "no id here")]
    kept = set_join.one_of_each_group(spark.createDataFrame(copies + extra, "doc_id long, text string")).collect()
    expected = groups_by_all_pairs({i: shingles(t) for i, t in copies})
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted({r for r in expected.values()})
    assert sum(r.doc_id is None for r in kept) == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert set_join.similarity_groups(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0


def test_bands_reach_the_recall():
    bands, rows = passages.tuned_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= passages.HASHES


def test_repeated_passages_and_their_removal(spark):
    rng = random.Random(3)
    passage = " ".join(rng.choices(WORDS, k=60))
    edited = passage.replace(passage.split()[30], "edited", 1)
    own = [" ".join(rng.choices(WORDS, k=70)) for _ in range(6)]
    short = " ".join(WORDS[:49])
    rows = [(1, own[0] + "\n" + passage), (2, passage + "\n" + own[1]), (3, own[2] + "\n" + edited + "\n" + short), (4, own[3] + "\n" + short), (5, None), (6, ""), (7, passage), (8, own[4])]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, source string, cut int")
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.paragraph, r.removed) for r in found} == {(1, 1, False), (2, 0, True), (3, 1, True), (7, 0, True)}
    assert {r.copies for r in found} == {4}
    left = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert left == dict(rows) | {2: own[1], 3: own[2] + "\n" + short, 7: ""}


def test_passages_over_several_lines_and_inside_longer_ones(spark):
    rng = random.Random(11)
    fresh = lambda n: [f"x{rng.getrandbits(60)}" for _ in range(n)]
    over_lines, inside, short = fresh(66), fresh(55), fresh(49)
    a, b, c, d = (" ".join(fresh(n)) for n in (5, 40, 90, 30))
    rows = [
        (1, a + "\n" + "\n".join(" ".join(over_lines[k : k + 11]) for k in range(0, 66, 11))),
        (2, b + " " + " ".join(over_lines[:30]) + "\n\n" + " ".join(over_lines[30:]) + "\n" + d),
        (3, c + " " + " ".join(inside + short)),
        (4, b[:50] + "\n" + d[:70] + "  " + " ".join(inside).upper() + " " + c[:200]),
        (5, " ".join(short) + "\nend"),
        (6, "again " * 140),
        (None, " ".join(over_lines)),
    ]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string").repartition(3)
    left = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert left == dict(rows) | {1: a, 2: b + "\n" + d, 4: b[:50] + "\n" + d[:70] + "  " + c[:200], 6: "again " * 49 + "again"}
    found = [r for r in passages.repeated_passages(docs).collect() if r.n_words == 66]
    assert {(r.doc_id, r.paragraph, r.word, r.copies, r.removed) for r in found} == {(None, 0, 0, 3, False), (1, 1, 5, 3, True), (2, 0, 40, 3, True)}
    assert len({r.group_id for r in found}) == 1


def test_runs_match_a_comparison_of_all_windows(spark):
    """Words that lie in a window with an earlier, not overlapping copy are removed, and no others."""
    rng = random.Random(19)
    length = 12
    stock = [[rng.choice(WORDS) for _ in range(40)] for _ in range(4)]
    texts = []
    for i in range(80):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(stock))[rng.randint(0, 15) : rng.randint(20, 40)]
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "edited"
            words += part + rng.choices(WORDS, k=rng.randint(0, 9)) + ["la", "li"] * rng.choice([0, 0, 15])
        texts.append((i, "".join(w + rng.choice(["\n", " ", " ", " ", " "]) for w in words)))
    texts += [(80, texts[3][1]), (81, texts[4][1]), (82, None), (83, "")]

    first, expected = {}, set()
    for i, text in texts:
        words = (text or "").split()
        for w in range(len(words) - length + 1):
            doc, word = first.setdefault(tuple(words[w : w + length]), (i, w))
            if doc != i or w >= word + length:
                expected |= {(i, k) for k in range(w, w + length)}
    docs = spark.createDataFrame(texts, "id long, text string").withColumn("source", F.xxhash64("id", "text")).repartition(5)
    found = runs.shared_runs(docs, length).where("removed").collect()
    assert {(r.id, k) for r in found for k in range(r.word, r.word + r.n_words)} == expected
    assert len(expected) > 1000


def test_texts_stay_in_place_while_runs_are_found(spark, monkeypatch, capsys):
    """However many marks repeat, no text is shuffled to find the blocks that have them."""
    written = {}
    monkeypatch.setattr(frames, "BROADCAST_LONGS", -1)
    monkeypatch.setattr(runs, "stored", lambda df, name: frames.stored(written.setdefault(name, df), name))
    docs = spark.createDataFrame([(i, " ".join(WORDS[i : i + 30])) for i in range(6)], "id long, text string").withColumn("source", F.xxhash64("id", "text"))
    assert {r.id for r in runs.shared_runs(docs, 12).where("removed").collect()} == {1, 2, 3, 4, 5}
    capsys.readouterr()
    written["run-blocks"].explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_key_tables_hold_all_their_keys_and_few_others(spark):
    keys = mixed(np.arange(30_000, dtype=np.uint64))
    held = spark.createDataFrame([(int(k),) for k in keys[:10_000].view(np.int64)], "key long")
    table = frames.key_table(held)
    assert frames.may_hold(table, keys[:10_000]).all()
    assert frames.may_hold(table, keys[10_000:]).mean() < 0.1
    assert not frames.may_hold(frames.key_table(held.limit(0)), keys).any()
