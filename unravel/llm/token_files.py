"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds, for each part in document order,

* ``NNNNN.tokens``: the ids of its documents, end id included, as unsigned
  little-endian integers of 2 or 4 bytes, without any header;
* ``NNNNN.index``: little-endian 64-bit integers: where each document's ids
  begin within the part and where the last ends (n + 1), then the n document
  ids, then n flags (0 where the document had no id);

and ``parts``, a Parquet table with one row per part.  A part's first token in
the corpus is the prefix sum of the parts before it, so tasks write
independently and nothing is renumbered.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unravel.llm.frames import documents
from unravel.session import work_dir

#: Distinct words whose ids a worker keeps; a full store starts anew.
WORDS_KEPT = 700_000
DOCS_AT_ONCE = 500
#: ASCII punctuation that may stand around a word. An apostrophe can begin a contraction, so it is none.
AROUND_WORDS = "".join(c for c in punctuation if c != "'")
#: Letters whose lower case depends on their neighbours or has two characters.
UNEVEN_CASE = frozenset("\u03a3\u0130")
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Byte-level models write printable bytes as themselves and the others, in order, as characters from 256 on.
BYTE_ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_PARTS = "part int, path string, first_id long, documents long, tokens long, width int"


class WordEncoder:
    """Encodes texts with a ``tokenizers`` model, each distinct word once.

    The model must never join characters across a space or a line break, which
    holds for models that split words off before merging and drop white space.
    Most new words are letters with punctuation around them.  Where the model
    lower-cases, composes and splits those as usual (which is tried out on a
    few words), its merges are called on the letters alone, and the many words
    that differ in punctuation only share the work.
    """

    def __init__(self, tokenizer_file: str, end_id: int, dtype: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        self.end = np.array([end_id], dtype).tobytes()
        self.dtype, self.kind = dtype, np.dtype(dtype).char
        self.known: dict[str, bytes] = {}
        self.letters: dict[str, bytes] = {}
        tried = ["The", "\u00c9t\u00e9", "stra\u00dfe", "word", "\u0416\u0443\u043a", "\u8a9e"]
        self.splits = all(self._letters(w) == self._whole(w) and self._whole(f'"{w}!,') == self._whole('"') + self._whole(w) + self._whole("!,") for w in tried)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes() if text else b""

    def _letters(self, word: str) -> bytes:
        """Ids of a run of composed letters, from the model's merges over its byte alphabet."""
        word = word.lower()
        if word not in self.letters:
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_ALPHABET)
            self.letters[word] = array(self.kind, [t.id for t in self.merges.tokenize(spelled)]).tobytes()
        return self.letters[word]

    def _word(self, word: str) -> bytes:
        core = word.strip(AROUND_WORDS)
        if not self.splits or not core.isalpha() or "<" in word:
            return self._whole(word)
        if not core.isascii() and (UNEVEN_CASE.intersection(core) or not is_normalized("NFC", core)):
            return self._whole(word)
        if core == word:
            return self._letters(word)
        lead, tail = word.split(core, 1)
        return (self._known(lead) if lead else b"") + self._letters(core) + (self._known(tail) if tail else b"")

    def _known(self, word: str) -> bytes:
        if word not in self.known:
            self.known[word] = self._whole(word)
        return self.known[word]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids with the end id, as packed integers."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        if len(self.letters) > WORDS_KEPT:
            self.letters.clear()
        for word in set().union(*split).difference(self.known):
            self.known[word] = self._word(word)
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) + self.end for words in split]


_encoders: dict[tuple, WordEncoder] = {}


def _encoder(*key) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(*key)
    return _encoders[key]


def _width(tokenizer_file: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    return 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id) < 1 << 16 else 4


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
    id_column: str = "doc_id", text_column: str = "text", parts: int | None = None,
) -> None:
    """Encode every whole text and write the files into a new ``folder``, ascending by document id.

    ``folder`` must be on storage that all executors reach; ``tokenizer_file``
    must exist on each.  Null texts are encoded as empty; rows without an id
    come first; rows that share an id are ordered by text.  An empty table
    gives a folder without token files.  A file appears under its name only
    once it is whole, and a task that runs again writes the same file.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = _width(tokenizer_file, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, end_id, f"<u{width}")
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        part = TaskContext.get().partitionId()
        name, own = f"{root}/{part:05d}", uuid.uuid4().hex
        lengths: list[int] = []
        ids: list[int | None] = []
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{name}.{own}") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                    piece = batch.slice(at, DOCS_AT_ONCE)
                    encoded = encoder.encode(piece.column(1).to_pylist())
                    ids += piece.column(0).to_pylist()
                    lengths += [len(x) // width for x in encoded]
                    out.write(b"".join(encoded))
        starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        index = np.concatenate([starts, [i or 0 for i in ids], [i is not None for i in ids]]).astype("<i8")
        with store.open_output_stream(f"{name}.{own}i") as out:
            out.write(index.tobytes())
        store.move(f"{name}.{own}", f"{name}.tokens")
        store.move(f"{name}.{own}i", f"{name}.index")
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([part], pa.int32()), "path": [name], "first_id": pa.array(ids[:1] or [None], pa.int64()),
                "documents": [len(ids)], "tokens": [int(starts[-1])], "width": pa.array([width], pa.int32()),
            }
        )

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = texts.repartitionByRange(parts, "id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(write, _PARTS).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in order of its tokens: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(_PARTS).parquet(f"{folder}/parts").where("documents > 0")
    based = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    local = folder.startswith(("/", "file:"))
    root = folder

    def mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
        if not store.get_file_info(path).size:
            return np.zeros(0, kind)
        if local:
            return np.memmap(path, kind, "r")
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.LocalFileSystem() if local else fs.FileSystem.from_uri(root)[0]
        for batch in batches:
            for part in batch.to_pylist():
                n = part["documents"]
                index = mapped(store, f"{part['path']}.index", "<i8")
                tokens = mapped(store, f"{part['path']}.tokens", f"<u{part['width']}")
                starts, ids, has_id = index[: n + 1], index[n + 1 : 2 * n + 1], index[2 * n + 1 :]
                for at in range(0, n, DOCS_AT_ONCE):
                    to = min(n, at + DOCS_AT_ONCE)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(ids[at:to], pa.int64(), mask=has_id[at:to] == 0),
                            "start": pa.array(part["base"] + starts[at:to]),
                            "n_tokens": pa.array(np.diff(starts[at : to + 1])),
                            "ids": pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[at:to], starts[at + 1 : to + 1])], pa.binary()),
                        }
                    )

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return based.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files with the word-level BPE model, and read back where each document lies and its checksum."""
    folder = work_dir(spark, "token-files")
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents(spark, data_dir), folder, model, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
