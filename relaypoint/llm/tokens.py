"""Token ids on disk, each one addressable without decoding its neighbours.

Ids are cut into bytes.  The first level of a file holds the lowest byte of
every id, the next level the second byte of those ids that have one, and so on.
A bitmap on each level marks the ids that continue, and a directory counts the
marks before every 64th, so an id's place on the next level takes one lookup.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.common import table
from ..session import run_dir
from .common import stage
from .files import create, open_file

MAGIC = b"TOKDAC01"
END = 2
# Texts encoded at a time.
TEXTS = 5000
# Words merged at a time.
RUN = 100


def layout(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, continuation bitmap (64-bit words) and rank directory of each level."""
    levels, ids = [], ids.astype(np.uint32)
    while len(ids) or not levels:
        more = ids > 255
        bits = np.zeros(-(-len(ids) // 64) * 8, np.uint8)
        packed = np.packbits(more, bitorder="little")
        bits[: len(packed)] = packed
        marks = bits.view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks))])[: len(marks)].astype("<u4")
        levels.append(((ids & 255).astype(np.uint8), marks, before))
        ids = ids[more] >> 8
    return levels


def write_ids(out: pa.NativeFile, doc_ids: list, ends: np.ndarray, ids: np.ndarray) -> None:
    """One file: sizes, the documents and where each ends, then the levels."""
    levels = layout(ids)
    names = json.dumps(doc_ids).encode()
    out.write(MAGIC + struct.pack("<4Q", len(names), len(doc_ids), len(levels), len(ids)))
    out.write(struct.pack(f"<{len(levels)}Q", *(len(chunks) for chunks, _, _ in levels)))
    out.write(names)
    out.write(ends.astype("<u8").tobytes())
    for parts in levels:
        for part in parts:
            out.write(part.tobytes())


class TokenFile:
    """A token file opened for reading at random places."""

    def __init__(self, path: str):
        with open_file(path) as f:
            data = f.read()
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        names, n_docs, n_levels, self.n_ids = struct.unpack_from("<4Q", data, len(MAGIC))
        at = len(MAGIC) + 32
        sizes = struct.unpack_from(f"<{n_levels}Q", data, at)
        at += 8 * n_levels
        self.doc_ids = json.loads(data[at: at + names])
        at += names
        self.ends = np.frombuffer(data, "<u8", n_docs, at).astype(np.int64)
        at += 8 * n_docs
        self.levels = []
        for size in sizes:
            parts = []
            for kind, n in (("u1", size), ("<u8", -(-size // 64)), ("<u4", -(-size // 64))):
                parts.append(np.frombuffer(data, kind, n, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places, in any order."""
        out, mine = np.zeros(len(places), np.uint32), np.arange(len(places))
        places = np.asarray(places, np.int64)
        for depth, (chunks, marks, before) in enumerate(self.levels):
            out[mine] |= chunks[places].astype(np.uint32) << np.uint32(8 * depth)
            word, bit = marks[places >> 6], (places & 63).astype(np.uint64)
            more = (word >> bit) & np.uint64(1) == 1
            ahead = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places, mine = (before[places >> 6] + ahead.astype(np.int64))[more], mine[more]
            if not len(places):
                break
        return out

    def ids(self) -> np.ndarray:
        """All ids of the file in order, without looking up places."""
        out = np.zeros(0, np.uint32)
        for chunks, marks, _ in reversed(self.levels):
            above, out = out, chunks.astype(np.uint32)
            more = np.unpackbits(marks.view(np.uint8), count=len(chunks), bitorder="little").view(bool)
            out[more] |= above << np.uint32(8)
        return out

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's ``i``-th document."""
        return self.at(np.arange(self.ends[i - 1] if i else 0, self.ends[i]))


def joined(lists: pa.ListArray, which: pa.Array, offsets: pa.Array) -> pa.ListArray:
    """Groups of lists, each made one list: group ``i`` is ``which[offsets[i]:offsets[i + 1]]``."""
    taken = lists.take(which)
    return pa.ListArray.from_arrays(taken.offsets.take(offsets), taken.values)


class Encoder:
    """Encodes many texts at once, and each distinct word in them once.

    A single blank always starts a new token, so texts can be cut there without
    changing their ids.  Beside other white space that holds only between two
    visible characters.
    """

    CROWDED = r" [\x00- \x7f-\x{a0}\p{Z}]|[\x00- \x7f-\x{a0}\p{Z}] "
    CUT = r"([!-~\p{L}]) ([!-~\p{L}])"
    # Tokens also end between a letter or digit and a sign, and around a single line break.
    SIGN = r"([\p{L}\p{N}])([!-/:-@\[-`{-~])"
    BREAK = r"([!-~\p{L}])\n([!-~\p{L}])"
    WORD = r"^ \p{L}+$"

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.merger = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
        self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        tokens = self.tokenizer.get_vocab()
        # The byte-level alphabet writes a blank as \u0120.
        self.starts = np.zeros(max(tokens.values()) + 1, bool)
        self.starts[[i for token, i in tokens.items() if token.startswith("\u0120")]] = True

    def has_added(self, texts: pa.Array) -> pa.Array:
        found = pa.array(np.zeros(len(texts), bool))
        for token in self.added:
            found = pc.or_(found, pc.match_substring(texts, token))
        return found

    def encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of any pieces of text."""
        encoded = self.tokenizer.encode(pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces))
        return sizes, np.array(encoded.ids, np.uint32)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of words with a blank before each, ``RUN`` of them merged at a time.

        Tokens that start with a blank tell the words apart.  Should a token reach
        over a blank, there are fewer of them than words; then each is encoded alone.
        """
        runs = pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, RUN), pa.int32()), words)
        encoded = self.merger.encode_batch_fast(pc.binary_join(runs, "").to_pylist(), add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        starts = np.flatnonzero(self.starts[ids])
        return (np.diff(starts, append=len(ids)), ids) if len(starts) == len(words) else self.encode_each(words)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each piece of text."""
        is_word = pc.and_not(pc.match_substring_regex(pieces, self.WORD), self.has_added(pieces)).to_numpy(False)
        words = np.flatnonzero(is_word)
        words = words[: len(words) // RUN * RUN]
        rest = np.delete(np.arange(len(pieces)), words)
        sizes, ids = self.encode_each(pieces.take(pa.array(rest)))
        if len(words):
            sizes, ids = map(np.concatenate, zip((sizes, ids), self.encode_words(pieces.take(pa.array(words)))))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, sizes)), pa.int32()), pa.array(ids))
        return lists.take(pa.array(np.argsort(np.concatenate([rest, words]))))

    def cut(self, texts: pa.Array, mark: str) -> pa.Array:
        """Texts with a mark wherever they can be cut."""
        marked, crowded = pc.replace_substring(texts, " ", f"{mark} "), pc.match_substring_regex(texts, self.CROWDED)
        if not pc.any(crowded).as_py():
            return marked
        return pc.replace_with_mask(
            marked, crowded, pc.replace_substring_regex(texts.filter(crowded), self.CUT, f"\\1{mark} \\2"))

    def cut_signs(self, pieces: pa.Array, mark: str) -> pa.Array:
        """Pieces with a mark between words and signs, so that a word is encoded once whatever signs follow it."""
        marked = pc.replace_substring_regex(pieces, self.BREAK, f"\\1{mark}\n{mark}\\2")
        marked = pc.replace_substring_regex(marked, self.SIGN, f"\\1{mark}\\2")
        return pc.if_else(self.has_added(pieces), pieces, marked)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids of all texts one after another.  Null texts have none."""
        texts = pc.fill_null(texts, "")
        # Neither a backslash nor a digit, which mean something in a replacement, nor half a surrogate pair.
        marks = map(chr, chain(range(32), range(127, 0xD800), range(0xE000, 0x110000)))
        mark = next(c for c in marks if not pc.any(pc.match_substring(texts, c)).as_py())
        split = pc.split_pattern(self.cut(texts, mark), mark)
        pieces = split.values.dictionary_encode()
        parted = pc.split_pattern(self.cut_signs(pieces.dictionary, mark), mark)
        parts = parted.values.dictionary_encode()
        of_pieces = joined(self.encode(parts.dictionary), parts.indices, parted.offsets)
        of_texts = joined(of_pieces, pieces.indices, split.offsets)
        return np.diff(of_texts.offsets.to_numpy()).astype(np.int64), of_texts.values.to_numpy()


ENCODERS: dict[int, Encoder] = {}


def writer(folder: str, vocabulary: str, end: int):
    """Writes each batch of documents as one file and reports it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # other tasks use the other cores
    key = zlib.crc32(vocabulary.encode())
    encode = ENCODERS.get(key) or ENCODERS.setdefault(key, Encoder(vocabulary))

    def write(batch: pa.RecordBatch) -> tuple[str, int, int]:
        counts, ids = [], []
        for i in range(0, len(batch), TEXTS):
            n, part = encode(batch.column(1).slice(i, TEXTS))
            ids.append(np.insert(part, np.cumsum(n), end))
            counts.append(n + 1)
        ends = np.cumsum(np.concatenate(counts))
        path, out = create(folder, ".tokens")
        with out:
            write_ids(out, batch.column(0).to_pylist(), ends, np.concatenate(ids))
        return path, len(batch), int(ends[-1])

    return write


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end: int = END) -> DataFrame:
    """Encode every text into files under ``folder``, in ascending ``doc_id`` order.

    Returns the catalogue, one row per file: ``path``, ``n_docs``, ``n_ids`` and
    ``start``, the number of ids in all files before it.  Each document ends
    with the id ``end``, also an empty or null one.  Null ids come first;
    repeated rows are kept.  ``vocabulary``: the text of a tokenizer file.
    """

    def run(batches):
        from pyspark import TaskContext

        write, part = writer(folder, vocabulary, end), TaskContext.get().partitionId()
        for n, batch in enumerate(b for b in batches if len(b)):
            path, n_docs, n_ids = write(batch)
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "n": [n], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stage(ordered.mapInArrow(run, "part bigint, n bigint, path string, n_docs bigint, n_ids bigint"), "tokens")
    before = Window.orderBy("part", "n").rowsBetween(Window.unboundedPreceding, 0)
    return files.select("path", "n_docs", "n_ids", (F.sum("n_ids").over(before) - F.col("n_ids")).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the catalogued files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = TokenFile(path)
                starts = np.concatenate([[0], tokens.ends[:-1]]).astype(np.int64)
                ids = tokens.ids().astype("<u4", copy=False)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), tokens.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.doc_ids, pa.int64()), pa.array(starts + start), pa.array(tokens.ends - starts),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, min(files.count(), 10_000)), "path")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encoded(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and read the documents back from them."""
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    return read_documents(write_tokens(docs, run_dir(docs.sparkSession, "tokens"), vocabulary))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, in ``doc_id`` order, as read back from disk."""
    return encoded(table(spark, data_dir, "documents"))
