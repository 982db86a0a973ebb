"""SentencePiece BPE ids of whole texts, and texts from ids.

Merging pairs by rank until nothing merges gives one segmentation.  It can be
found without merging the whole text: a row of tokens is that segmentation
exactly if every two neighbours, merged anew from their characters, come out
as the same two tokens.  So the encoder walks a word from its start, takes the
longest token that matches there and suits its left neighbour, and steps back
when none does; positions that led nowhere are marked and not tried again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from re import compile as pattern

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from unravel.llm.frames import documents, unused

SPACE = "▁"
END_ID = 2
#: Distinct words and runs that a worker keeps; a full store starts anew.
KEPT = 400_000
DOCS_AT_ONCE = 200
#: No token spans two of these runs: a line break alone; spaces, and the letters or the other characters after them.
_RUNS = pattern(rf"\n|{SPACE}*(?:[^\W\d_²³¹]+|(?:(?!{SPACE}|\n)[\W\d_²³¹])+)|{SPACE}+")


class Vocabulary:
    """The pieces of a model file: ranks of mergeable ones, byte pieces, and what each id decodes to."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        control = [model.is_control(i) or model.is_unknown(i) for i in range(len(model))]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        own = [i for i in range(len(model)) if not control[i] and not model.is_byte(i)]
        self.ids = {self.pieces[i]: i for i in own}
        self.scores = {self.pieces[i]: model.get_score(i) for i in own}
        if len(self.byte_ids) != 256 or not all(map(_RUNS.fullmatch, self.ids)):
            raise ValueError("the model needs byte pieces, and pieces of either letters or other characters")
        self.decoded = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in self.byte_ids.items():
            self.decoded[i] = bytes([byte])
        for i in range(len(model)):
            if control[i]:
                self.decoded[i] = " ⁇ ".encode() if model.is_unknown(i) else b""


class PieceEncoder:
    """Exact BPE of a SentencePiece vocabulary with byte fallback."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.scores, self.byte_ids = vocabulary.ids, vocabulary.scores, vocabulary.byte_ids
        scores = sorted(self.scores.values())
        self.tied = {s for s, t in zip(scores, scores[1:]) if s == t}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            # A piece that its own characters don't merge into never occurs.
            if len(piece) > 1 and self.scores[piece] not in self.tied and self.merge(piece) == [piece]:
                self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}
        self.suits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours from single characters on: the best score first, then the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def merge_long(self, text: str) -> list[str]:
        """The same as ``merge`` in O(n log n): the pairs wait in a heap, and merged characters leave a linked list."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                joined = parts[i] + parts[after[i]]
                if joined in self.scores:
                    heappush(pairs, (-self.scores[joined], i, joined))

        pairs: list[tuple[float, int, str]] = []
        for i in range(len(parts)):
            offer(i)
        while pairs:
            _, i, joined = heappop(pairs)
            # A pair is out of date once either side of it has been merged.
            if not parts[i] or after[i] >= len(parts) or parts[i] + parts[after[i]] != joined:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = joined, "", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def _suit(self, left: str, right: str) -> bool:
        suit = self.suits[left, right] = self.merge(left + right) == [left, right]
        return suit

    def split(self, word: str) -> list[str]:
        """The word's tokens; characters without a piece stand alone."""
        if word.startswith(SPACE * 2):
            # Pieces of several spaces share one score, so only merging decides between them.
            return self.merge_long(word)
        # Lengths of the tokens from each position: matches are found by their ends, so they ascend.
        at: list[list[int]] = [[1] for _ in word]
        for end, length in self.matches.iter(word):
            at[end - length + 1].append(length)
        dead, position, size, known = 0, 0, len(word), self.suits.get
        tokens: list[str] = []
        last = None
        tries = at[0]
        left = len(tries)
        while position < size:
            while left:
                left -= 1
                end = position + tries[left]
                if dead >> end & 1:
                    continue
                token = word[position:end]
                if last is not None:
                    suit = known((last, token))
                    if not (self._suit(last, token) if suit is None else suit):
                        continue
                tokens.append(token)
                last, position = token, end
                if end < size:
                    tries = at[end]
                    left = len(tries)
                break
            else:
                dead |= 1 << position
                position -= len(tokens.pop())
                tries = at[position]
                left = tries.index(len(last))
                last = tokens[-1] if tokens else None
        return tokens

    def _packed(self, run: str) -> bytes:
        ids = list(map(self.ids.get, tokens := self.split(run)))
        if None in ids:
            ids = [i for t in tokens for i in ([self.ids[t]] if t in self.ids else map(self.byte_ids.__getitem__, t.encode()))]
        return array("i", ids).tobytes()

    def _run(self, run: str) -> bytes:
        known = self.runs.get(run)
        if known is None:
            known = self.runs[run] = self._packed(run)
        return known

    def _word(self, word: str) -> bytes:
        """Ids of a word with its space before it."""
        if word.isalpha():
            # Kept as a word by the caller; a second copy as a run would take as much memory again.
            return self._packed(SPACE + word)
        return b"".join(map(self._run, _RUNS.findall(SPACE + word)))

    def forget(self) -> None:
        """Drop the stores of known words."""
        for store in (self.words, self.runs, self.suits):
            store.clear()

    def encode(self, text: str | None) -> bytes:
        """Ids as packed 32-bit integers, without an end id."""
        if not text:
            return b""
        if len(self.words) > KEPT:
            self.words.clear()
        if len(self.runs) > KEPT:
            self.runs.clear()
            self.suits.clear()
        words = text.split(" ")
        if "" in words or SPACE in text:
            return b"".join(map(self._run, _RUNS.findall(SPACE + text.replace(" ", SPACE))))
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


_encoders: dict[str, PieceEncoder] = {}


def _encode(batches: Iterator[pa.RecordBatch], model_file: str, end_id: int, ids_column: str) -> Iterator[pa.RecordBatch]:
    if model_file not in _encoders:
        _encoders.clear()
        _encoders[model_file] = PieceEncoder(Vocabulary(model_file))
    encode, end = _encoders[model_file].encode, np.array([end_id], "<i4").tobytes()
    try:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                packed = [encode(text) + end for text in part.column(part.num_columns - 1).to_pylist()]
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
                ids = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids.cast(pa.list_(pa.int32()))], names=[*part.schema.names[:-1], ids_column])
    finally:
        # Workers outlive their tasks, and what runs in them next needs the memory.
        _encoders[model_file].forget()


def _decode(batches: Iterator[pa.RecordBatch], decoded: list[bytes], text_column: str) -> Iterator[pa.RecordBatch]:
    # A second copy of the pieces, without a leading space, serves the first id of each text.
    pieces = pa.array(decoded + [p.removeprefix(b" ") for p in decoded], pa.large_binary())
    for batch in batches:
        for start in range(0, batch.num_rows, DOCS_AT_ONCE):
            part = batch.slice(start, DOCS_AT_ONCE)
            lists = part.column(part.num_columns - 1)
            sizes = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ids[offsets[:-1][sizes > 0]] += len(decoded)
            taken = pieces.take(pa.array(ids))
            ends = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1]
            data = (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            where = ends[offsets].tolist() if len(ids) else [0] * len(offsets)
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(where, where[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text_column])


def encoded(
    docs: DataFrame, model_file: str, text_column: str = "text", end_id: int = END_ID, ids_column: str = "ids", decoded_column: str | None = None
) -> DataFrame:
    """``docs`` with the text column replaced by its ids (array<int>) and an end id.

    A null or empty text has the end id alone.  ``model_file`` must exist on every executor.
    ``decoded_column`` adds the text that the ids stand for, as ``decoded`` does, but in the
    same pass: a task then needs one Python worker, not two.
    """
    rest = [c for c in docs.columns if c != text_column]
    moved = docs.select(*rest, F.col(text_column).cast("string").alias(unused(docs, "whole_text")))
    schema = moved.drop(moved.columns[-1]).schema.add(ids_column, ArrayType(IntegerType()))
    encode = partial(_encode, model_file=model_file, end_id=end_id, ids_column=ids_column)
    if decoded_column is None:
        return moved.mapInArrow(encode, schema)
    texts = Vocabulary(model_file).decoded
    return moved.mapInArrow(lambda batches: _decode(encode(batches), texts, decoded_column), schema.add(decoded_column, "string"))


def decoded(frame: DataFrame, model_file: str, text_column: str = "decoded") -> DataFrame:
    """``frame``, whose last column holds ids, with the text that they stand for.

    The space before the first word is dropped; control ids such as the end id add nothing.
    """
    schema = type(frame.schema)(list(frame.schema.fields)).add(text_column, "string")
    return frame.mapInArrow(partial(_decode, decoded=Vocabulary(model_file).decoded, text_column=text_column), schema)


def digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: id, number of ids, and SHA-256 of its ids in decimal and of the text decoded from them."""
    both = decoded(encoded(docs.select("doc_id", "text"), model_file), model_file)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_model(tokenizer_dir: str | None = None) -> str:
    """The piece model in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole document, decode the ids again, and return digests of both."""
    return digests(documents(spark, data_dir), piece_model(tokenizer_dir))
