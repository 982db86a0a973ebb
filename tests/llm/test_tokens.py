"""Encoders against their libraries, and token files read back."""

import os
import random
import zlib

import numpy as np
import pytest

from unravel.llm import pieces, token_files

#: Fragments that are awkward for tokenizers: marks, controls, spaces, special tokens as text.
FRAGMENTS = ["a", "B", "th", "ing", "́", " ", "\x85", "\t", "\r", "Σ", "İ", "ß", "1", "22", "'s", "'", "!", "<|endoftext|>", "</s>", "🙂", "‍", " ", "  ", "     ", "\n", "é", "é", "가", "\x00", "²", "▁", "==", "...", "語"]


def odd_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_word_encoder_equals_the_library(folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), token_files.WordEncoder(path, 2, "<u2")
    texts = odd_texts(4000)
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_piece_encoder_equals_the_library(folder):
    from sentencepiece import SentencePieceProcessor

    path = pieces.piece_model(folder)
    library, own = SentencePieceProcessor(model_file=path), pieces.PieceEncoder(pieces.Vocabulary(path))
    for text in odd_texts(4000):
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text), repr(text)
    for spaces in (2, 15, 16, 17, 33, 500, 100_000):
        text = "padded" + " " * spaces + "text"
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text), spaces


def test_pieces_decode_as_the_library_does(spark, folder):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=pieces.piece_model(folder))
    rows = list(enumerate([None, "", *odd_texts(300), "long " * 40_000]))
    docs = spark.createDataFrame([(i, t, [1], "x") for i, t in rows], "doc_id long, text string, ids array<int>, decoded string").drop("ids", "decoded")
    found = {r.doc_id: r for r in pieces.decoded(pieces.encoded(docs, pieces.piece_model(folder)), pieces.piece_model(folder)).collect()}
    for i, text in rows:
        assert found[i].ids == [*library.encode(text or ""), 2]
        assert found[i].decoded == library.decode(found[i].ids)


def test_one_worker_encodes_and_decodes(spark, folder, capsys):
    docs = spark.createDataFrame(list(enumerate([None, "", *odd_texts(50)])), "doc_id long, text string")
    model = pieces.piece_model(folder)
    once = pieces.encoded(docs, model, decoded_column="decoded")
    capsys.readouterr()
    once.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sorted(once.collect()) == sorted(pieces.decoded(pieces.encoded(docs, model), model).collect())


def test_token_files_round_trip(spark, folder, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(i * 7 % 101 - 50, t) for i, t in enumerate([None, "", *odd_texts(80)])] + [(None, "no id")]
    target = os.path.join(scratch, "files")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), target, path, 2, parts=4)
    found = token_files.read_token_files(spark, target).collect()
    start = 0
    by_id = {r.doc_id: r for r in found}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (by_id[i].start, by_id[i].n_tokens, zlib.crc32(by_id[i].ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    flat = np.concatenate([np.fromfile(os.path.join(target, f), "<u2") for f in sorted(os.listdir(target)) if f.endswith(".tokens")])
    assert len(flat) == start == sum(r.n_tokens for r in found)


def test_token_files_of_an_empty_table(spark, folder, scratch):
    target = os.path.join(scratch, "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), target, os.path.join(folder, "word_bpe_49k.json"), 2, parts=2)
    assert token_files.read_token_files(spark, target).count() == 0
