"""Languages of texts and of the spans within mixed texts.

Each word gets a score for every language from its three-byte sequences.  The
script a word is written in narrows the candidates first.  A path of least
cost through the words, paying for every switch of language, then labels
spans, and the language of most words is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.llm.frames import documents
from unravel.llm.words import FOLD, text_bytes

#: Labelled texts that the scores are learned from; the choice is by hash of the id.
TRAINING_TEXTS = 20_000
_SLOT_BITS = 18
#: What a switch of language costs, in nats of word score.
SWITCH = 12.0
#: A language is a candidate for a script that at least this share of its words use.
LEAST_SHARE = 0.01
OTHER = -30.0
TEXTS_AT_ONCE = 250

#: Scripts by the first bytes of their characters in UTF-8: (from, to, script).
SCRIPTS = [
    (b"A", b"Z", "latin"), (b"a", b"z", "latin"), (b"\xc3\x80", b"\xca\xaf", "latin"), (b"\xcd\xb0", b"\xcf\xbf", "greek"),
    (b"\xd0\x80", b"\xd4\xaf", "cyrillic"), (b"\xd4\xb0", b"\xd6\x8f", "armenian"), (b"\xd6\x90", b"\xd7\xbf", "hebrew"),
    (b"\xd8\x80", b"\xdd\xbf", "arabic"), (b"\xe0\xa4", b"\xe0\xa5", "devanagari"), (b"\xe0\xb8", b"\xe0\xb9", "thai"),
    (b"\xe3\x81", b"\xe3\x83", "kana"), (b"\xe4\xb8", b"\xe9\xbf", "han"), (b"\xea\xb0", b"\xed\x9f", "hangul"),
]
_NAMES = sorted({s for _, _, s in SCRIPTS})
_FIRST = np.zeros(1 << 16, np.uint8)
for _from, _to, _script in SCRIPTS:
    _a, _b = (int.from_bytes((e + fill)[:2], "big") for e, fill in ((_from, b"\x00"), (_to, b"\xff")))
    _FIRST[_a : _b + 1] = _NAMES.index(_script) + 1
_LETTER = np.array([chr(b).isalpha() if b < 0x80 else True for b in range(256)])


@dataclass
class LanguageModel:
    """``scores``: log chance of each three-byte slot by language; ``open``: which languages each script leaves."""

    names: list[str]
    scores: np.ndarray
    open: np.ndarray


def _spelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word of several texts: where it begins and ends in the three-byte slots; the slots; each text's first word; scripts."""
    data, offsets = text_bytes(texts)
    data = np.concatenate([data, np.zeros(2, np.uint8)])
    letters = _LETTER[data]
    letters[-2:] = False
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(letters & (~np.append(False, letters[:-1]) | first[:-1]))
    ends = np.flatnonzero(letters & (~np.append(letters[1:], False) | first[1:])) + 1
    plain = np.where(letters, FOLD[data], 32).astype(np.uint64)
    before = np.append(np.uint64(32), plain[:-1])
    after = np.append(plain[1:], np.uint64(32))
    slots = (((before << np.uint64(16) | plain << np.uint64(8) | after) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    pair = data[starts].astype(np.int64) << 8 | data[np.minimum(starts + 1, len(data) - 1)]
    return starts, ends, slots, np.searchsorted(starts, offsets), _FIRST[pair]


def learn(rows: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from (id, text, lang) rows with known languages, at most ``texts`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for lang in set(batch.column(1).to_pylist()):
                own = batch.filter(pa.compute.equal(batch.column(1), lang)).column(0)
                for start in range(0, len(own), TEXTS_AT_ONCE):
                    starts, ends, slots, _, scripts = _spelled(own.slice(start, TEXTS_AT_ONCE))
                    inside = np.zeros(len(slots) + 1, np.int64)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, ends, -1)
                    seen = totals.setdefault(lang, [np.zeros(1 << _SLOT_BITS, np.int64), np.zeros(len(_NAMES) + 1, np.int64)])
                    seen[0] += np.bincount(slots[np.cumsum(inside[:-1]) > 0], minlength=1 << _SLOT_BITS)
                    seen[1] += np.bincount(scripts, minlength=len(_NAMES) + 1)
        for lang, (seen, scripts) in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"lang": [lang], "slots": [used], "counts": [seen[used]], "scripts": [scripts]})

    known = rows.where("id is not null and text is not null and lang is not null")
    chosen = F.broadcast(known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(texts))
    counted = known.join(chosen, "id").select("text", "lang").mapInArrow(count, "lang string, slots array<long>, counts array<long>, scripts array<long>").toArrow()
    names = sorted(set(counted["lang"].to_pylist()))
    seen, scripts = np.full((1 << _SLOT_BITS, len(names)), 0.5), np.zeros((len(_NAMES) + 1, len(names)))
    for lang, slots, counts, own in zip(*(counted[c].to_pylist() for c in ("lang", "slots", "counts", "scripts"))):
        k = names.index(lang)
        seen[slots, k] += counts
        scripts[:, k] += own
    usual = scripts / np.maximum(scripts.sum(0), 1) >= LEAST_SHARE
    usual[~usual.any(1)] = True
    return LanguageModel(names, np.log(seen / seen.sum(0)).astype(np.float32), usual)


def word_scores(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Each word's score by language (0 for the best), and each text's first word."""
    starts, ends, slots, at, scripts = _spelled(texts)
    out = np.zeros((len(starts), len(model.names)))
    if len(starts):
        for k in range(len(model.names)):
            sums = np.concatenate([[0.0], np.cumsum(model.scores[slots, k], dtype=np.float64)])
            out[:, k] = sums[ends] - sums[starts]
        out[~model.open[scripts]] += OTHER
        out -= out.max(1, keepdims=True)
    return out, at


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the path with the best sum of scores, less ``switch`` for every change."""
    n, k = scores.shape
    came = np.zeros((n, k), np.int8)
    value = scores[0].tolist()
    stay = list(range(k))
    for i, row in enumerate(scores[1:].tolist(), 1):
        top = max(value)
        jump = top - switch
        leader = value.index(top)
        came[i] = [j if value[j] >= jump else leader for j in stay]
        value = [(v if v >= jump else jump) + s for v, s in zip(value, row)]
    path = np.empty(n, np.int8)
    state = value.index(max(value))
    for i in range(n - 1, -1, -1):
        path[i] = state
        state = came[i, state]
    return path


def paths(scores: np.ndarray, at: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """``best_path`` of several texts' words.

    A path of several spans has at least half as many switches as spans.  So
    where no stretch of words gains more than half a switch from leaving the
    text's best single language, that language is the whole path; only other
    texts are walked word by word.
    """
    counts = np.diff(at)
    text = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros(len(scores), np.int8)
    if not len(scores):
        return out
    sums = np.stack([np.bincount(text, scores[:, k], len(counts)) for k in range(scores.shape[1])], 1)
    main = sums.argmax(1)
    out[:] = main[text]
    own = scores[np.arange(len(scores)), out]
    gains = np.zeros(len(counts))
    apart = (np.abs(scores).sum() + 1) * text
    for k in range(scores.shape[1]):
        run = np.cumsum(scores[:, k] - own)
        before = np.append(0.0, run[:-1])
        least = np.minimum.accumulate(before - apart) + apart
        np.maximum.at(gains, text, run - least)
    for t in np.flatnonzero(gains > switch / 2):
        out[at[t] : at[t + 1]] = best_path(scores[at[t] : at[t + 1]], switch)
    return out


def identified(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, ``lang_pred``, ``score`` (share of the words in that language) and ``spans``.

    ``spans`` lists (lang, first word, number of words) in order; words are runs
    of letters.  Null texts and texts without a letter are ``und``, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = part.column(1)
                scores, at = word_scores(texts, own)
                path = paths(scores, at)
                lang, share, spans = [], [], []
                for t, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
                    known = b > a and own.names and any(map(str.isalpha, texts[t].as_py()))
                    if not known:
                        lang.append("und")
                        share.append(0.0)
                        spans.append([])
                        continue
                    labels = path[a:b]
                    counts = np.bincount(labels, minlength=len(own.names))
                    cuts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), b - a]
                    lang.append(own.names[int(counts.argmax())])
                    share.append(float(counts.max() / (b - a)))
                    spans.append([{"lang": own.names[labels[i]], "first_word": i, "words": j - i} for i, j in zip(cuts, cuts[1:])])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang, pa.string()), pa.array(share, pa.float64()), pa.array(spans, kind)], names=["id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "id long, lang_pred string, score double, spans array<struct<lang: string, first_word: long, words: long>>"
    return rows.mapInArrow(identify, schema).withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of all documents; a quarter of them, by checksum of the id, is never learned from."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
