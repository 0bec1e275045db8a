"""Token ids of a collection, in files that give cheap access to single documents.

The file format is a Parquet table of packs. A pack holds the ids of a run of
documents in ascending id order. Each document is one zstandard frame, so a
short one is read without its neighbours, and all frames share a dictionary
trained on serialized ids, without which short texts would hardly compress.
A pack names the dictionary by hash and indexes its frames by document:

``part, number``     order of the packs
``dictionary``       SHA-256 of the dictionary that the frames need
``doc_ids, tokens``  documents of the pack and how many ids each has
``ends``             where each document's frame ends within ``frames``
``frames``           the frames, end to end
``n_tokens``         ids in the pack

Ids are serialized as little-endian unsigned 16-bit integers if the vocabulary
allows, else 32-bit. The dictionary lies in a table of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.sampling import about
from larder.session import new_work_dir

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_ID = 2
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on the first ids of about this many documents.
DICTIONARY_DOCS = 2_000
DICTIONARY_DOC_BYTES = 4 << 10

PACK_BYTES = 1 << 20
ENCODED_AT_ONCE = 8 << 20
_CACHED_WORDS = 700_000
_PIECES_AT_ONCE = 500

PACK_SCHEMA = ("part int, number int, dictionary string, doc_ids array<long>, tokens array<long>, "
               "ends array<long>, frames binary, n_tokens long")


@cache
def _encoder(path: str) -> Encoder:
    """One encoder per worker process, so that tasks share the words it remembers."""
    return Encoder(path)


def _forget_latest(cache: dict[str, bytes]) -> None:
    """Bring ``cache`` back to its bound; what was met first is mostly the frequent part."""
    for _ in range(len(cache) - _CACHED_WORDS):
        cache.popitem()


def _piece_pattern(tokenizer: Tokenizer) -> str | None:
    """Pattern of the pieces that ``tokenizer`` encodes one by one.

    None unless it lower-cases composed text, cuts it by one pattern, turns
    the pieces into bytes and marks their ends, which is what PieceEncoder relies on.
    """
    match json.loads(tokenizer.to_str()):
        case {"normalizer": {"type": "Sequence", "normalizers": [
                  {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                  {"type": "Lowercase"}]},
              "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
                  {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                  {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]},
              "model": {"type": "BPE", "end_of_word_suffix": str(suffix)}} if suffix:
            return pattern
    return None


class Encoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    Vocabularies whose tokens never span white space give the same ids for a
    text as for its words one by one. Texts with a special token's marker are
    encoded whole, since such a token may hold anything.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.words: dict[str, bytes] = {}
        pattern = _piece_pattern(self.tokenizer)
        self.pieces = PieceEncoder(self.tokenizer, pattern, self.dtype) if pattern else None

    def _bytes(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _learn(self, new: set[str]) -> None:
        plain = [w for w in new if w.split() == [w]] if self.pieces else []
        if plain:
            self.words.update(zip(plain, self.pieces.encode(plain), strict=True))
        other = list(new.difference(plain))
        self.words.update(zip(other, self._bytes(other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Serialized ids of each text, with the id that ends a document."""
        end = np.array([END_ID], self.dtype).tobytes()
        special = {i: self._bytes([t])[0] + end for i, t in enumerate(texts) if self.special.search(t)}
        split = pc.split_pattern(pc.replace_substring(
            pa.array(["" if i in special else t for i, t in enumerate(texts)], pa.large_string()), "\n", " "), " ")
        # Each distinct word is looked up once, and its ids are copied to wherever it stands.
        words = split.flatten().dictionary_encode()
        distinct, at = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        _forget_latest(self.words)
        self._learn(set(distinct).difference(self.words))
        known = [self.words[w] for w in distinct]
        sizes = np.fromiter(map(len, known), np.int32, len(known)) // self.dtype.itemsize
        stored, starts = np.frombuffer(b"".join(known), self.dtype), np.cumsum(sizes, dtype=np.int32) - sizes
        ends = split.offsets.to_numpy().tolist()

        def ids(words: np.ndarray) -> bytes:
            n = sizes[words]
            through = np.cumsum(n, dtype=np.int32)
            return stored[np.repeat(starts[words] - through + n, n) + np.arange(through[-1], dtype=np.int32)].tobytes()

        return [special.get(i) or ids(at[a:b]) + end for i, (a, b) in enumerate(zip(ends, ends[1:]))]


class PieceEncoder:
    """Encodes words by the pieces that a vocabulary cuts them into.

    A word and the punctuation after it are pieces of their own, so pieces
    recur more often than words do. New ones are encoded many at a time,
    without the normalizer, which takes most of the time of a short text.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str, dtype: np.dtype) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.normalizer, self.dtype = tokenizer.normalizer, dtype
        self.pattern = regex.compile(f"{pattern}| ")
        self.tokenizer = Tokenizer(tokenizer.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # Tokens that end a piece have a suffix that no other has.
        vocabulary = tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        for start in range(0, len(new), _PIECES_AT_ONCE):
            pieces = new[start:start + _PIECES_AT_ONCE]
            found, = self.tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)
            ids = np.array(found.ids, self.dtype).tobytes()
            ends = (np.flatnonzero(self.last[found.ids]) + 1) * self.dtype.itemsize
            self.known.update(zip(pieces, (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())), strict=True))

    def encode(self, words: list[str]) -> list[bytes]:
        """Serialized ids of each word; words hold no white space and aren't empty."""
        other = iter(self.normalizer.normalize_str(" ".join(w for w in words if not w.isascii())).split(" "))
        pieces = self.pattern.findall(" ".join(w.lower() if w.isascii() else next(other) for w in words))
        _forget_latest(self.known)
        self._learn(list(set(pieces).difference(self.known, " ")))
        encoded, word = [], b""
        for piece in pieces:
            if piece == " ":
                encoded.append(word)
                word = b""
            else:
                word += self.known[piece]
        return [*encoded, word]


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A zstandard dictionary for the ids of ``docs``; empty if there are too few to learn from."""
    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            ids = encoder.encode([t[:DICTIONARY_DOC_BYTES] for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_pydict({"ids": pa.array([i[:DICTIONARY_DOC_BYTES] for i in ids], pa.binary())})

    sample = [bytes(r["ids"]) for r in about(docs, "id", DICTIONARY_DOCS).mapInArrow(
        samples, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(sample)).as_bytes()
    except zstandard.ZstdError:
        return b""


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First place of every run of equal values, and the place behind it."""
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def _packer(tokenizer_path: str, dictionary: bytes) -> Callable:
    name = hashlib.sha256(dictionary).hexdigest()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(tokenizer_path), 0
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes = np.cumsum([len(t) for t in texts])
            # Long runs of text repeat more words, which are then looked up once.
            encoded = [ids for start, stop in _runs(sizes // ENCODED_AT_ONCE) for ids in encoder.encode(texts[start:stop])]
            for start, stop in _runs(sizes // PACK_BYTES):
                serialized = encoded[start:stop]
                frames = [compressor.compress(s) for s in serialized]
                tokens = [len(s) // encoder.dtype.itemsize for s in serialized]
                yield pa.RecordBatch.from_pylist([{
                    "part": TaskContext.get().partitionId(), "number": number, "dictionary": name,
                    "doc_ids": batch.column("id").slice(start, stop - start).to_pylist(), "tokens": tokens,
                    "ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames),
                    "n_tokens": sum(tokens)}], _arrow_schema())
                number += 1
    return pack


def _arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("part", pa.int32()), ("number", pa.int32()), ("dictionary", pa.string()),
                      ("doc_ids", longs), ("tokens", longs), ("ends", longs), ("frames", pa.binary()),
                      ("n_tokens", pa.int64())])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write ``path``/packs and ``path``/dictionary for all ``docs``.

    A null text has no ids but the one that ends a document. Documents without
    an id come first, and rows that share an id stand side by side, ordered by
    a hash of the text. Spark commits the files, so lost executors leave no
    halves behind.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dictionary = train_dictionary(given, tokenizer_path)
    docs.sparkSession.createDataFrame(
        [(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))], "dictionary string, content binary"
    ).coalesce(1).write.parquet(f"{path}/dictionary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given.repartitionByRange(parts, "id").sortWithinPartitions("id", F.xxhash64("text")).mapInArrow(
        _packer(tokenizer_path, dictionary), PACK_SCHEMA).write.parquet(f"{path}/packs")


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r["dictionary"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def _unpack(pack: dict, dictionaries: dict[str, bytes], only: int | None = None) -> Iterator[tuple[int, bytes]]:
    """Place in the pack and serialized ids of its documents, or of those with one id."""
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionaries[pack["dictionary"]]))
    starts = [0, *pack["ends"]]
    for i, doc_id in enumerate(pack["doc_ids"]):
        if only is None or doc_id == only:
            yield i, decompressor.decompress(pack["frames"][starts[i]:starts[i + 1]])


def _widen(serialized: bytes, tokens: int) -> np.ndarray:
    return np.frombuffer(serialized, f"<u{len(serialized) // tokens}").astype("<u4")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Ids of one document, decompressing no other; None if the files lack it."""
    pack = spark.read.parquet(f"{path}/packs").where(F.array_contains("doc_ids", F.lit(doc_id))).first()
    if pack is None:
        return None
    i, serialized = next(_unpack(pack.asDict(), _dictionaries(spark, path), doc_id))
    return _widen(serialized, pack["tokens"][i]).tolist()


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place among all ids, its number of ids and their CRC-32, from the files.

    Columns ``doc_id, start, n_tokens, ids_crc32``; the checksum is over the
    ids as little-endian unsigned 32-bit integers.
    """
    packs = spark.read.parquet(f"{path}/packs")
    dictionaries = _dictionaries(spark, path)

    # Starts follow from counts: first per part, then per pack within its part.
    by_part = packs.groupBy("part").agg(F.sum("n_tokens").alias("_tokens")).select(
        F.col("part").alias("_part"),
        (F.sum("_tokens").over(Window.orderBy("part")) - F.col("_tokens")).alias("_before"))
    starts = packs.select("part", "number", "n_tokens").join(by_part, F.col("part") == F.col("_part")).select(
        F.col("part").alias("_part"), F.col("number").alias("_number"),
        (F.col("_before") + F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number"))
         - F.col("n_tokens")).alias("start"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack = batch.slice(row, 1).to_pylist()[0]
                tokens = np.array(pack["tokens"], np.int64)
                sums = [zlib.crc32(_widen(s, pack["tokens"][i]).tobytes())
                        for i, s in _unpack(pack, dictionaries)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(pack["doc_ids"], pa.int64()),
                    "within": pa.array(np.cumsum(tokens) - tokens),
                    "n_tokens": pa.array(tokens), "ids_crc32": pa.array(sums, pa.int64()),
                    "part": pa.array([pack["part"]] * len(sums), pa.int32()),
                    "number": pa.array([pack["number"]] * len(sums), pa.int32())})

    # Starts are joined to the documents' short rows, so that no frame is shuffled.
    return packs.mapInArrow(
        index, "doc_id long, within long, n_tokens long, ids_crc32 long, part int, number int").join(
        starts, (F.col("part") == F.col("_part")) & (F.col("number") == F.col("_number"))).select(
        "doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def encode_collection(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and index what was written."""
    path = new_work_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_path)
    return read_token_index(docs.sparkSession, path)
