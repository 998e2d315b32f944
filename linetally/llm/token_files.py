"""Files of token ids in which single short documents stay cheap to read.

Every document's ids are compressed on their own, with a zstandard dictionary that all documents
share; it is trained on the ids of a sample of short documents, which gain most from it. A file
holds consecutive documents in ascending order of their ids:

* a line ``token-ids/1 <SHA-256 of the dictionary> <ids before this file> <documents>``,
* for each document its id, its number of token ids and the end of its frame, as three arrays of
  little-endian 64-bit integers,
* the frames, each the document's ids as little-endian unsigned 32-bit integers.

The dictionary lies beside the files. Null and empty texts have the end id alone. Repeated rows
are written as often as they occur; rows without a document id are left out.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm.tables import pin, read_table
from linetally.session import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES = 2000, 16 << 10     # the dictionary is trained on at most so many texts up to this length
BLOCK_CHARS = 2_000_000      # text whose words are encoded together
KNOWN_WORDS = 250_000        # encoded words that a task remembers
FILE_BYTES = 8 << 20
LAST_LETTER = 0xFF           # up to here, letters have no combined forms


class WordEncoder:
    """Encodes texts by their words, each distinct one once, for tokenizers that never join text across white space.

    Words of plain letters with closing punctuation, the bulk of most texts, go straight to the tokenizer's merges:
    it takes a run of letters as one piece, and prepares each of these letters by itself.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True          # their strings in a text are ordinary text
        prepare = lambda text: self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        self.letters = {code: prepare(chr(code))[0][0] for code in range(LAST_LETTER + 1) if chr(code).isalpha()}
        self.known: dict[str, bytes] = {}
        self.closings = {"": b""}

    def _encode_words(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        merge, others = self.tokenizer.model.tokenize, []
        for word in words:
            letters = word.rstrip(punctuation)
            if letters.isalpha() and ord(max(letters)) <= LAST_LETTER:
                closing = word[len(letters):]
                if closing not in self.closings:
                    self.closings[closing] = _pack(self.tokenizer.encode(closing, add_special_tokens=False).ids)
                yield word, _pack([token.id for token in merge(letters.translate(self.letters))]) + self.closings[closing]
            else:
                others.append(word)
        for at in range(0, len(others), 1000):
            part = others[at:at + 1000]
            yield from zip(part, (_pack(found.ids) for found in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        texts = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*texts)
        new = words.difference(self.known)
        if len(new) + len(self.known) > KNOWN_WORDS:         # most words are rare; keep those that occur here
            self.known = {word: self.known[word] for word in words.difference(new)}
        self.known.update(self._encode_words(new))
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _blocks(texts: pa.StringArray) -> Iterator[tuple[int, list[str]]]:
    first, block, size = 0, [], 0
    for n, text in enumerate(texts):
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield first, block
            first, block, size = n + 1, [], 0
    if block:
        yield first, block


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for data like the samples; their plain bytes if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _shared_dictionary(documents: DataFrame, tokenizer: str) -> bytes:
    chance = F.xxhash64("doc_id")
    short = documents.filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    chosen = short.select("doc_id").orderBy(chance, "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = short.join(chosen, "doc_id", "left_semi").orderBy(chance, "doc_id", "text").limit(SAMPLE_DOCUMENTS).collect()
    return train_dictionary([ids for ids in WordEncoder(tokenizer).encode([row.text for row in texts]) if ids])


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``documents`` (doc_id, text) by a tokenizer given as JSON, and write their ids under a new folder."""
    documents = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = documents.sparkSession
    dictionary = _shared_dictionary(documents, tokenizer)
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))       # as large as the vocabulary
    end = _pack([end_id])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dictionary = shared.value
        encoder = WordEncoder(tokenizer)
        frames = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False)
        for batch in batches:
            for first, texts in _blocks(batch.column(1)):
                sizes, packed = [], []
                for ids in encoder.encode(texts):
                    sizes.append(len(ids) // 4 + 1)
                    packed.append(frames.compress(ids + end))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(sizes, pa.int64()),
                                                  pa.array(packed, pa.binary())], names=["doc_id", "n_tokens", "frame"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per file: its task, the ids before it in this task, its numbers of ids and documents, and its content."""
        part, start = TaskContext.get().partitionId(), 0
        index, frames, size = [], [], 0

        def file() -> pa.RecordBatch:
            ids, tokens, sizes = np.array(index, "<i8").T
            body = b"".join([ids.tobytes(), tokens.tobytes(), np.cumsum(sizes).astype("<i8").tobytes(), *frames])
            values = part, start, int(tokens.sum()), len(ids), body
            return pa.RecordBatch.from_arrays([pa.array([value]) for value in values], names=["part", "start", "tokens", "documents", "body"])

        for batch in batches:
            for doc_id, tokens, frame in zip(*(column.to_pylist() for column in batch.columns)):
                index.append((doc_id, tokens, len(frame)))
                frames.append(frame)
                size += len(frame) + 24
                if size >= FILE_BYTES:
                    yield (done := file())
                    start += done.column(2)[0].as_py()
                    index, frames, size = [], [], 0
        if index:
            yield file()

    frames = pin(documents.mapInArrow(compress, "doc_id long, n_tokens long, frame binary"), "token-frames")
    files = pin(frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame")
                .mapInArrow(gather, "part long, start long, tokens long, documents long, body binary"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)      # a row for each task
    starts = pin(files.groupBy("part").agg(F.sum("tokens").alias("tokens"))
                 .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")), "token-starts")
    header = F.concat_ws(" ", F.lit("token-ids/1"), F.lit(hashlib.sha256(dictionary).hexdigest()), F.col("before") + F.col("start"), "documents")
    content = F.concat(header, F.lit("\n"), F.col("body").cast("string"))
    files.join(starts, "part").select(content.alias("value")).write.option("maxRecordsPerFile", 1).text(f"{path}/files")
    (spark.createDataFrame([(bytearray(dictionary),)], "value binary").coalesce(1).select(F.col("value").cast("string"))
     .write.text(f"{path}/dictionary"))


def read_file(content: bytes, dictionary: bytes, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, int, bytes]]:
    """``(doc_id, start, n_tokens, ids)`` of a file's documents, or of the wanted ones alone, which are found by its index."""
    end = content.index(b"\n")
    _, digest, start, documents = content[:end].decode().split(" ")
    if digest != hashlib.sha256(dictionary).hexdigest():
        raise ValueError("the file was written with another dictionary")
    ids, tokens, ends = np.frombuffer(content, "<i8", 3 * int(documents), end + 1).reshape(3, -1)
    frames = memoryview(content)[end + 1 + 24 * int(documents):]
    starts = int(start) + np.cumsum(tokens) - tokens
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    for n in range(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted))):
        frame = frames[ends[n - 1] if n else 0:ends[n]]
        yield int(ids[n]), int(starts[n]), int(tokens[n]), reader.decompress(frame, max_output_size=4 * int(tokens[n]))


def read_tokens(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids`` of the documents under ``path``."""
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
    shared = spark.sparkContext.broadcast(stored.load(f"{path}/dictionary").first().content[:-1])    # without the line's end

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "token_ids"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in read_file(content.as_py(), shared.value, wanted):
                    rows.append(row)
                    size += len(row[3])
                    if size >= FILE_BYTES:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    return stored.load(f"{path}/files").select("content").mapInArrow(parse, "doc_id long, start long, n_tokens long, token_ids binary")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files in the shared folder and list them as they are read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
