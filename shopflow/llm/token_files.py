"""Token ids in Arrow files of equal-length sequences.

A file holds one stretch of the documents in key order. Its record batches have
two fixed-size-list columns, ``input_ids`` (unsigned 16 or 32 bits) and ``mask``
(false for padding after the file's last id), so sequence ``i`` is found by
arithmetic and read from the mapped file without a copy. A second file lists the
documents: key, first id and number of ids.
"""

from __future__ import annotations

import string
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.blocks import text_blocks
from shopflow.llm.files import new_name, one_per_task, open_file, open_folder, stored_list

SEQUENCE = 2048
BATCH_SEQUENCES = 64
MAX_WORDS = 1_200_000
DOCS_PER_FILE = 10_000
# New words that the library gets as one text, and the character that parts them there.
WORDS_PER_TEXT = 100
MARK = "\x01"
LETTERS, SIGNS = string.ascii_letters, string.punctuation


class WordEncoder(dict):
    """Ids of words between spaces or line ends, remembered per word.

    For tokenizers that drop white space and never join what stands on its two
    sides; unknown words go to the tokenizers library together. If the tokenizer
    also ignores case and cuts words from signs, "Word," is put together from
    "word" and ",", so that only the two parts are encoded.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Names of special tokens in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        lower, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.cuts = bool(lower and cut) \
            and lower.normalize_str(LETTERS + SIGNS) == LETTERS.lower() + SIGNS \
            and all([span for _, span in cut.pre_tokenize_str(f"a{sign}{SIGNS}")]
                    == [(0, 1), (1, 2 + len(SIGNS))] for sign in SIGNS)

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word. The library takes many words as one text, with a mark behind
        each, in less time than one by one."""
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        groups = [words[i:i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)]
        texts = ["".join([f"{word} {MARK} " for word in group]) for group in groups]
        out = []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False)):
            ids = np.array(found.ids, self.kind)
            ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
            if len(ends) == len(group):
                data, size = ids.tobytes(), ids.itemsize
                stops = (ends * size).tolist()
                out += [data[a:b] for a, b in zip([0, *[stop + size for stop in stops]], stops)]
            else:  # A word holds the mark itself.
                out += [np.array(one.ids, self.kind).tobytes() for one in
                        self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
        return out

    def _learn(self, new: set[str]) -> None:
        parts = {}
        for word in new if self.cuts else ():
            head = word.rstrip(SIGNS)
            if head.isascii() and head.isalpha():
                parts[word] = head.lower(), word[len(head):]
        unknown = [part for part in {part for both in parts.values() for part in both}
                   .union(new.difference(parts)) if part not in self]
        self.update(zip(unknown, self._ids(unknown)))
        for word, (head, tail) in parts.items():
            self[word] = self[head] + self[tail]

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        if len(self) > MAX_WORDS:
            self.clear()
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn({word for some in words for word in some if word not in self})
        end = np.array([end_id], self.kind).tobytes()
        return [np.frombuffer(b"".join([*map(self.__getitem__, some), end]), self.kind)
                for some in words]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


class SequenceFile:
    """Writes ids as they come and pads the last sequence."""

    def __init__(self, sink: pa.NativeFile, kind: type, length: int):
        self.kind, self.length, self.rest, self.count = kind, length, np.zeros(0, kind), 0
        self.schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                   for values in (ids, np.arange(len(ids)) < real)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def add(self, ids: list[np.ndarray]) -> None:
        held = np.concatenate([self.rest, *ids])
        self.count += len(held) - len(self.rest)
        size = self.length * BATCH_SEQUENCES
        full = len(held) - len(held) % size
        for start in range(0, full, size):
            self._write(held[start:start + size], size)
        self.rest = held[full:]

    def close(self) -> None:
        if len(self.rest):
            padding = np.zeros(-len(self.rest) % self.length, self.kind)
            self._write(np.concatenate([self.rest, padding]), len(self.rest))
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int,
                      key: str = "doc_id", text: str = "text",
                      length: int = SEQUENCE) -> DataFrame:
    """Encode all texts into files under ``folder`` and list the files.

    ``tokenizer`` is the JSON of a tokenizer that drops white space. Documents
    stand in ascending order of ``key`` (null keys first, equal keys in no
    fixed order), each followed by ``end_id``; a null or empty text is just that
    id. Other columns play no part. Returns ``part, path, documents, n_ids``,
    where ``part`` orders the files; an empty table gives no file.
    """
    def run(batches):
        encoder, writer, index = _encoder(tokenizer), None, None
        system, path = open_folder(folder)
        name = new_name(path, "")
        for block in text_blocks(batches, "text"):
            if writer is None:
                sinks = [system.open_output_stream(name + end) for end in (".ids", ".docs")]
                writer = SequenceFile(sinks[0], encoder.kind, length)
                schema = pa.schema([("key", block.schema.field("key").type),
                                    ("first", pa.int64()), ("n_ids", pa.int64())])
                index, rows = pa.ipc.new_file(sinks[1], schema), 0
            ids = encoder.encode([t or "" for t in block.column("text").to_pylist()], end_id)
            sizes = np.array([len(some) for some in ids], np.int64)
            firsts = writer.count + np.cumsum(sizes) - sizes
            index.write_batch(pa.record_batch(
                [block.column("key"), pa.array(firsts), pa.array(sizes)], schema=schema))
            writer.add(ids)
            rows += len(ids)
        if writer is not None:
            writer.close()
            index.close()
            for sink in sinks:
                sink.close()
            prefix = folder.rstrip("/") + name[len(path):]
            yield pa.record_batch({
                "part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                "path": [prefix], "documents": pa.array([rows], pa.int64()),
                "n_ids": pa.array([writer.count], pa.int64())})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    files = max(1, -(-docs.count() // DOCS_PER_FILE))
    written = rows.repartitionByRange(files, "key").sortWithinPartitions("key") \
        .mapInArrow(run, "part long, path string, documents long, n_ids long")
    return stored_list(written, folder)


def read_token_files(files: DataFrame, key_type: str = "long") -> DataFrame:
    """Every document of the listed files: ``key, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files, and
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0))
                          .alias("start"))

    def run(batches):
        for batch in batches:
            for file in batch.to_pylist():
                with open_file(file["path"] + ".ids") as data, \
                        open_file(file["path"] + ".docs") as docs:
                    ids, index = pa.ipc.open_file(data), pa.ipc.open_file(docs)
                    parts = _slices(ids)
                    for i in range(index.num_record_batches):
                        rows = index.get_batch(i)
                        sums = [parts(first, count) for first, count in zip(
                            rows.column("first").to_pylist(), rows.column("n_ids").to_pylist())]
                        starts = rows.column("first").to_numpy() + file["start"]
                        yield pa.record_batch(
                            [rows.column("key"), pa.array(starts), rows.column("n_ids"),
                             pa.array(sums, pa.int64())],
                            names=["key", "start", "n_tokens", "ids_crc32"])

    return one_per_task(placed).mapInArrow(
        run, f"key {key_type}, start long, n_tokens long, ids_crc32 long")


def _slices(ids: pa.ipc.RecordBatchFileReader):
    """Checksum of any stretch of a file's ids, one record batch at a time."""
    size = ids.schema.field("input_ids").type.list_size * BATCH_SEQUENCES

    @lru_cache(maxsize=2)
    def values(number: int) -> np.ndarray:
        return ids.get_batch(number).column("input_ids").flatten().to_numpy()

    def checksum(first: int, count: int) -> int:
        crc, stop = 0, first + count
        while first < stop:
            number, at = divmod(first, size)
            some = values(number)[at:at + stop - first]
            crc = zlib.crc32(some.astype("<u4").tobytes(), crc)
            first += len(some)
        return crc

    return checksum
