"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The vocabulary grows with the cube root of the corpus.  Each of its words has
learned vectors, both as context and as the word to predict; words outside it
share vectors by their last two bytes.  A word is predicted in two steps from
the two words before it, each a bilinear form of vectors: first its class, then
the word within its class.  The most frequent words have a class each, the
others share classes by their last two bytes.  A class with many words is cut
into several by frequency, so that neither step has to weigh most of the
vocabulary.

Texts are encoded once.  Each task trains on its own share of all training
documents, telling real words from noise drawn by frequency, which needs no
normalisation; each vector is then averaged over the tasks that met its word.
Scores are normalised: products of matrices give every context the sums over
all classes, and over all words of the class.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from .common import BLANKS, per_batch, stage

SMOOTHING = 0.1
OWN_CLASS = 96  # words with a class of their own
SHARED_CLASSES = 160
CLASSES = OWN_CLASS + SHARED_CLASSES
# The vocabulary has at most this many words for each unit of the cube root of the number of tokens.
WORDS_PER_ROOT = 128
# A class has room for this many words, or for half the square root of the vocabulary if that is more.
ROOM = 128
WIDTH = 16
NOISE = 32
BATCH = 4096
RATE = 0.05
# No vector gets longer, so that no probability leaves the range of single precision.
LONGEST = 5
# Factors of probabilities that are held at a time while scoring.
FACTORS = 8_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words in lower case (A-Z only), then the end token: how many each text has, and those of all texts."""
    trimmed = pc.ascii_trim(pc.ascii_lower(pc.fill_null(texts, "")), BLANKS)
    ended = pc.binary_join_element_wise(trimmed, "", " ")  # the end token is the empty word after the last blank
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), "", ended))
    return np.diff(split.offsets.to_numpy()), split.flatten().cast(pa.binary()).dictionary_encode()


def shared_class(word: bytes) -> int:
    """The place among the shared classes of a word, by its last two bytes."""
    return zlib.crc32(word[-2:]) % SHARED_CLASSES


@dataclass
class Vocabulary:
    """Words and classes as numbers, called symbols.

    Symbols below ``OWN_CLASS`` are the most frequent words.  Then come the
    shared classes and what was cut off them, then for each ending all words
    outside the vocabulary, then the other words of the vocabulary, and last
    the start of a text.
    """

    symbols: dict[bytes, int]
    counts: np.ndarray  # tokens of each symbol
    classes: np.ndarray  # class of each symbol
    outside: np.ndarray  # smoothed counts of the words outside the vocabulary, for each shared class
    n_tokens: int
    n_words: int
    n_classes: int

    def look_up(self, words: list[bytes]) -> np.ndarray:
        get, first = self.symbols.get, self.n_classes
        return np.array([first + shared_class(w) if (s := get(w)) is None else s for w in words], np.int32)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, counted within each batch before the shuffle."""

    def counter():
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            _, words = tokens(batch.column(0))
            times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            return pa.RecordBatch.from_arrays([words.dictionary, pa.array(times)], ["word", "n"])
        return count

    return per_batch(docs.select("text"), counter, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def make_vocabulary(words: list[tuple[bytes, int]], totals: np.ndarray, sizes: np.ndarray) -> Vocabulary:
    """``words`` with their counts; ``totals`` and ``sizes`` are tokens and distinct words of each shared class."""
    words = sorted(words, key=lambda w: (-w[1], w[0]))
    n_tokens, n_words = int(totals.sum()), int(sizes.sum())
    endings = np.array([shared_class(w) for w, _ in words[OWN_CLASS:]], np.int64)
    room, filled = max(ROOM, int(np.sqrt(len(words)) / 2)), np.zeros(SHARED_CLASSES, np.int64)
    n_classes, latest, inner = CLASSES, np.arange(OWN_CLASS, CLASSES), np.zeros(len(endings), np.int64)
    for i, c in enumerate(endings.tolist()):
        if filled[c] == room:
            latest[c], filled[c], n_classes = n_classes, 0, n_classes + 1
        inner[i], filled[c] = latest[c], filled[c] + 1
    first = n_classes + SHARED_CLASSES
    places = np.r_[:min(len(words), OWN_CLASS), first:first + len(endings)]
    n = first + len(endings) + 1
    counts, classes = np.zeros(n), np.arange(n)
    classes[n_classes:first], classes[first:-1] = np.arange(OWN_CLASS, CLASSES), inner
    counts[places] = times = np.array([n for _, n in words], float)
    every = np.concatenate([np.array([shared_class(w) for w, _ in words[:OWN_CLASS]], np.int64), endings])
    outside = totals - np.bincount(every, times, SHARED_CLASSES)
    left = sizes - np.bincount(every, minlength=SHARED_CLASSES)
    counts[n_classes:first] = outside
    counts[OWN_CLASS:n_classes] = np.bincount(classes[n_classes:-1], counts[n_classes:-1], n_classes)[OWN_CLASS:]
    return Vocabulary(dict(zip((w for w, _ in words), places.tolist())), counts, classes,
                      outside + SMOOTHING * (left + 1), n_tokens, n_words, n_classes)  # one more for words never seen


def read_vocabulary(counted: DataFrame) -> Vocabulary:
    """The most frequent words; the rest of the word counts stays where it is."""
    shared = F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(SHARED_CLASSES))
    totals, sizes = np.zeros(SHARED_CLASSES), np.zeros(SHARED_CLASSES)
    for r in counted.groupBy(shared.cast("int").alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        totals[r.c], sizes[r.c] = r.n, r.k
    # Words by the size of their count, in steps of about 2 %: how low may a count be for the words to fit?
    step = F.floor(F.log("n") * 50)
    room, lowest = WORDS_PER_ROOT * np.cbrt(totals.sum()), None
    for r in sorted(counted.groupBy(step.alias("s")).count().collect(), key=lambda r: -r.s):
        room -= r["count"]
        if room < 0:
            break
        lowest = r.s
    words = [] if lowest is None else counted.where(step >= lowest).select("word", "n").collect()
    return make_vocabulary([(bytes(r.word), r.n) for r in words], totals, sizes)


class Model:
    """For each symbol: its vectors as the second last and the last word, as the one to predict, and a bias."""

    def __init__(self, vocabulary: Vocabulary):
        n, random = len(vocabulary.counts), np.random.default_rng(1)
        self.classes, self.n_classes = vocabulary.classes, vocabulary.n_classes
        shares = (vocabulary.counts + 1).astype(np.float64)
        for some in (shares[:self.n_classes], shares[self.n_classes:]):
            some /= some.sum()
        self.log_shares = np.log(shares).astype(np.float32)
        self.drawn_from = [np.cumsum(shares[:self.n_classes]), np.cumsum(shares[self.n_classes:-1])]
        self.rows = random.normal(0, 0.1, (n, 3 * WIDTH + 1)).astype(np.float32)
        self.rows[:, -1] = self.log_shares
        self.far, self.near, self.out = (self.rows[:, i * WIDTH: (i + 1) * WIDTH] for i in range(3))
        self.bias = self.rows[:, -1]

    def start_training(self) -> None:
        self.squares = [np.ones((len(self.rows), w), np.float32) for w in (WIDTH, WIDTH, WIDTH + 1)]
        self.met = np.zeros(len(self.rows))

    def step(self, part: int, at: np.ndarray, slopes: np.ndarray) -> None:
        """Move the rows ``at``, each by its summed slopes, less the further it has moved before."""
        order = np.argsort(at)
        at = at[order]
        firsts = np.flatnonzero(np.diff(at, prepend=-1))
        at, slopes = at[firsts], np.add.reduceat(slopes.take(order, 0), firsts)
        squares = self.squares[part].take(at, 0) + slopes * slopes
        self.squares[part][at] = squares
        self.rows[:, part * WIDTH: part * WIDTH + slopes.shape[1]][at] += RATE * slopes / np.sqrt(squares)

    def contrast(self, context: np.ndarray, real: np.ndarray, within: int, random: np.random.Generator) -> np.ndarray:
        """Learn to tell ``real`` symbols from ``NOISE`` ones drawn once for all; returns the contexts' slopes."""
        drawn = np.searchsorted(self.drawn_from[within], random.random(NOISE)).clip(max=len(self.drawn_from[within]) - 1)
        drawn += within * self.n_classes
        out, fake_out, shift = self.out[real], self.out[drawn], np.float32(np.log(NOISE))
        up = np.einsum("ij,ij->i", context, out) + self.bias[real] - self.log_shares[real] - shift
        down = context @ fake_out.T + (self.bias[drawn] - self.log_shares[drawn] - shift)
        up, down = 1 / (1 + np.exp(up)), -1 / (1 + np.exp(-down))
        slopes = np.concatenate([np.column_stack([up[:, None] * context, up]),
                                 np.column_stack([down.T @ context, down.sum(axis=0)])])
        self.step(2, np.concatenate([real, drawn]), slopes)
        return up[:, None] * out + down @ fake_out

    def train(self, before2: np.ndarray, before1: np.ndarray, word: np.ndarray, random: np.random.Generator) -> None:
        context = self.far[before2] + self.near[before1]
        slopes = self.contrast(context, self.classes[word], 0, random)
        inner = np.flatnonzero(word >= self.n_classes)
        if len(inner):
            slopes[inner] += self.contrast(context[inner], word[inner], 1, random)
        self.step(0, before2, slopes)
        self.step(1, before1, slopes)
        n = len(self.met)
        self.met += np.bincount(word, minlength=n) + np.bincount(before1[before1 == n - 1], minlength=n)
        self.met[:self.n_classes] += np.bincount(self.classes[word[inner]], minlength=self.n_classes)

    def start_scoring(self) -> None:
        for vectors in (self.far, self.near, self.out):
            vectors *= np.minimum(1, LONGEST / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))
        first = self.n_classes
        order = np.argsort(self.classes[first:-1], kind="stable") + first
        members = np.split(order, np.searchsorted(self.classes[order], np.arange(OWN_CLASS + 1, first)))
        self.place = np.arange(len(self.rows))
        for mine in members:
            self.place[mine] = np.arange(len(mine))
        self.groups = [(self.out[mine].T.copy(), self.bias[mine]) for mine in (np.arange(first), *members)]
        self.far, self.near = self.far.copy(), self.near.copy()
        self.spot = np.zeros(len(self.rows), np.int64)

    def distinct(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different symbols, and for each given one its place among them."""
        seen = np.zeros(len(self.spot), bool)
        seen[symbols] = True
        found = np.flatnonzero(seen)
        self.spot[found] = np.arange(len(found))
        return found, self.spot[symbols]

    def log_shares_of(self, before2: np.ndarray, before1: np.ndarray, group: int, place: np.ndarray) -> np.ndarray:
        """Log probability of the symbol at ``place`` in a group, after each two symbols.

        Each of the two has a factor for every member of the group, since the
        exponential of a sum is a product.  Symbols that come again share theirs,
        and pairs that come again share their sum.  Pairs are taken in order, as
        neighbours then find their factors in the processor's cache.
        """
        out, bias = self.groups[group]
        pairs, pair = np.unique(before1.astype(np.int64) * len(self.rows) + before2, return_inverse=True)
        (near, at1), (far, at2) = map(self.distinct, np.divmod(pairs, len(self.rows)))
        total, width = np.zeros(len(pairs), np.float32), max(32, FACTORS // (len(far) + len(near)))
        for low in range(0, len(bias), width):
            some = slice(low, low + width)
            factors2 = self.far[far] @ out[:, some]
            factors1 = self.near[near] @ out[:, some]
            factors1 += bias[some]
            np.exp(factors2, out=factors2), np.exp(factors1, out=factors1)
            step = max(64, 65536 // len(bias[some]))  # what fits into a processor's cache
            for i in range(0, len(total), step):
                total[i: i + step] += np.vecdot(factors2.take(at2[i: i + step], 0), factors1.take(at1[i: i + step], 0))
        chosen = bias[place] - np.log(total)[pair]
        for i in range(0, len(place), 4096):
            some = slice(i, i + 4096)
            context = self.far.take(before2[some], 0) + self.near.take(before1[some], 0)
            chosen[some] += np.vecdot(context, out.T.take(place[some], 0))
        return chosen

    def log_probabilities(self, before2: np.ndarray, before1: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Normalised natural log probability of each symbol after its context."""
        classes = self.classes[word]
        found = self.log_shares_of(before2, before1, 0, classes)
        inner = np.flatnonzero(word >= self.n_classes)
        order = inner[np.argsort(classes[inner].astype(np.uint16), kind="stable")]
        cuts = np.searchsorted(classes[order], np.arange(OWN_CLASS, self.n_classes + 1))
        for group, (low, high) in enumerate(zip(cuts, cuts[1:]), 1):
            if low < high:
                at = order[low:high]
                found[at] += self.log_shares_of(before2[at], before1[at], group, self.place[word[at]])
        return found


def contexts(symbols: np.ndarray, sizes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two symbols before each token, and its own, over several texts of ``sizes`` tokens, one after another."""
    firsts = np.cumsum(sizes) - sizes
    before1, before2 = np.roll(symbols, 1), np.roll(symbols, 2)
    before1[firsts] = before2[firsts] = start
    before2[firsts[sizes > 1] + 1] = start
    return before2, before1, symbols


def pieces(batch: pa.RecordBatch, column: int, start: int, texts: int = 1000):
    """The contexts of a batch of encoded texts, so many texts at a time, with the texts' sizes."""
    for i in range(0, len(batch), texts):
        some = batch.column(column).slice(i, texts)
        sizes = np.diff(some.offsets.to_numpy())
        yield contexts(some.flatten().to_numpy(), sizes, start), sizes


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.itemsize * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def unpacked(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.float32).reshape(len(values), -1)


def train(encoded: DataFrame, vocabulary: Vocabulary) -> Model:
    """Each symbol's average over the tasks' models, weighted by how often the task met it."""
    schema = "symbol int, met double, vectors binary"
    names = ["symbol", "met", "vectors"]

    def learn(batches):
        model, random = Model(vocabulary), np.random.default_rng(2)
        model.start_training()
        for batch in batches:
            for (before2, before1, word), _ in pieces(batch, 0, len(model.rows) - 1):
                order = random.permutation(len(word))
                for j in range(0, len(word), BATCH):
                    some = order[j: j + BATCH]
                    model.train(before2[some], before1[some], word[some], random)
        met = np.flatnonzero(model.met)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(model.met[met]), packed(model.rows[met])], names)

    def average(batches):
        width = 3 * WIDTH + 1
        total, weight = np.zeros((len(vocabulary.counts), width)), np.zeros(len(vocabulary.counts))
        for batch in batches:
            at, met = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            np.add.at(weight, at, met)
            np.add.at(total, at, unpacked(batch.column(2).to_pylist()) * met[:, None])
        met = np.flatnonzero(weight)
        rows = (total[met] / weight[met, None]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(weight[met]), packed(rows)], names)

    model = Model(vocabulary)
    parts = encoded.select("symbols").mapInArrow(learn, schema).repartition("symbol").mapInArrow(average, schema).toArrow()
    if len(parts):
        model.rows[parts["symbol"].to_numpy()] = unpacked(parts["vectors"].to_pylist())
    return model


def encoder(vocabulary: Vocabulary):
    """Texts as symbols, their word counts as far as the vocabulary has them, and the words that it lacks."""
    outside = slice(vocabulary.n_classes, vocabulary.n_classes + SHARED_CLASSES)
    logs = np.log10(vocabulary.counts + SMOOTHING)
    masses, rare = np.zeros(len(logs)), np.zeros(len(logs), bool)
    logs[outside], masses[outside], rare[outside] = 0, np.log10(vocabulary.outside), True

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, words = tokens(batch.column(3))
        which, ends = words.indices.to_numpy(), np.cumsum(sizes)
        symbols = vocabulary.look_up(words.dictionary.to_pylist())[which]
        add_up = lambda values: pa.array(np.add.reduceat(values, ends - sizes))
        missing = np.flatnonzero(rare[symbols])
        # Each missing word once for each text that has it.
        text = np.searchsorted(ends, missing, "right")
        pairs, times = np.unique(text * len(words.dictionary) + which[missing], return_counts=True)
        text, word = np.divmod(pairs, max(1, len(words.dictionary)))
        return pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(3)),
             pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(symbols)),
             add_up((~rare[symbols]).astype(np.int64)), add_up(logs[symbols]), add_up(masses[symbols]),
             pa.MapArray.from_arrays(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32),
                                     words.dictionary.take(pa.array(word)), pa.array(times))],
            ["row", "doc_id", "held_out", "symbols", "n_known", "known_log", "outside_log", "rare"])

    return run


def scorer(model: Model):
    """Log10 probability of each encoded text."""
    model.start_scoring()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums, lengths = [np.zeros(0)], [np.zeros(0, np.int64)]
        for at, sizes in pieces(batch, 1, len(model.rows) - 1, 2500):
            found = model.log_probabilities(*at).astype(np.float64) / np.log(10)
            sums.append(np.add.reduceat(found, np.cumsum(sizes) - sizes))
            lengths.append(sizes.astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.concatenate(lengths)), pa.array(np.concatenate(sums)), *(batch.column(i) for i in range(2, 7))],
            ["row", "n_tokens", "symbols_log", "doc_id", "held_out", "n_known", "known_log", "outside_log"])

    return run


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probabilities of each row's text, from a model of the rows that are not ``held_out`` (a condition).

    ``base_score`` adds up smoothed word frequencies, ``score`` is the model's.
    A null text is empty and has the end token only.  Repeated rows are scored
    one by one; columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    counted = stage(count_words(rows.where("not held_out")), "word-counts")
    vocabulary = read_vocabulary(counted)
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", "text")
    encoded = stage(per_batch(
        numbered, encoder, "row bigint, doc_id bigint, held_out boolean, symbols array<int>, n_known bigint, "
        "known_log double, outside_log double, rare map<binary, bigint>", vocabulary), "encoded-texts")
    model = train(encoded.where("not held_out"), vocabulary)
    scored = per_batch(
        encoded.select("row", "symbols", "doc_id", "held_out", "n_known", "known_log", "outside_log"), scorer,
        "row bigint, n_tokens bigint, symbols_log double, doc_id bigint, held_out boolean, n_known bigint, "
        "known_log double, outside_log double", model)
    rare = (
        encoded.select("row", F.explode("rare").alias("word", "times")).join(counted, "word", "left")
        .groupBy("row").agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"))
    )
    total = float(np.log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1)))
    rest = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") + rest - F.col("n_tokens") * total).alias("base_score"),
        # Outside the vocabulary, words with the same ending are told apart by their counts.
        (F.col("symbols_log") + rest - F.col("outside_log")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, chosen by id, is not learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_texts(table(spark, data_dir, "documents"), held_out)
