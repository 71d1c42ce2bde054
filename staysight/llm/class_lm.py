"""A class-based bigram language model in the manner of Brown et al.

The probability of a word given the one before it is the probability of its class after the other's class,
times the word's share of its class. The most frequent words are assigned to classes by exchange: each word
moves to the class that raises the likelihood of the corpus most, until none moves. Every other word that
occurs often enough then joins the class whose neighbours are most like its own. Rarer words form one class,
and the end of a text is a class of its own. Counts cover the whole corpus, and classes grow with its vocabulary.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count as numbers_from, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.llm.workspace import stored, texts_of

END = b""  # no word is empty
ADDED = 0.1  # added to every count
OFTEN = 5  # words that occur so many times have a class
# At least; there are as many classes as the cube root of the words that occur often, which keeps the time of the
# exchange in proportion to these words.
CLASSES = 48
CLUSTERED_WORDS = 512
CLUSTERED_PER_CLASS = 10
# Counts of so many frequent words are sent to every task; the counts of all others are joined.
SHARED_WORDS = 131_072
# All words that occur often are also marked in a table of so many bits, whatever their number. Most of the others can
# be told by it, and have their class without being looked up; more words only make it tell fewer.
MARKED_BITS = 1 << 26
COUNTED_TOGETHER = 200_000
NEIGHBOURS_TOGETHER = 2_000_000


def words_of(text: str) -> list[bytes]:
    """The words between ASCII white space with A-Z in lower case, then the end."""
    return [*text.encode().lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in texts_of(batch.column(0)):
                found.update(words_of(text))
                if len(found) > COUNTED_TOGETHER:
                    yield flushed()
        yield flushed()

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def mark_often(counts: DataFrame) -> bytes:
    """The bits of all words that occur often; at most ``MARKED_BITS`` reach the driver."""
    place = F.crc32("word") % MARKED_BITS
    bit = F.expr(f"shiftleft(1L, cast(crc32(word) % {MARKED_BITS} % 64 AS int))")
    found = counts.where(F.col("n") >= OFTEN).groupBy(F.floor(place / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKED_BITS // 64, np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks.astype("<i8").tobytes()


def is_marked(marks: bytes, word: bytes) -> bool:
    """True for every word that occurs often, and for few others."""
    place = zlib.crc32(word) % MARKED_BITS
    return bool(marks[place >> 3] >> (place & 7) & 1)


class ClassOf(dict):
    """Classes of frequent words; any other word has the class ``other`` if it isn't marked, and ``unknown`` if it is."""

    def __init__(self, classes: dict[bytes, int], marks: bytes, other: int, unknown: int):
        super().__init__(classes)
        self.marks, self.other, self.unknown = marks, other, unknown

    def __missing__(self, word: bytes) -> int:
        return self.unknown if is_marked(self.marks, word) else self.other

    def __reduce__(self):
        return ClassOf, (dict(self), self.marks, self.other, self.unknown)


def count_pairs(texts: DataFrame, numbers: dict[bytes, int], size: int) -> np.ndarray:
    """How often each number's words follow another's; words that ``numbers`` lacks share the last of ``size`` numbers.

    The texts are taken as one sequence each, starting after an end.
    """
    shared = texts.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                words = words_of(text)
                codes = np.fromiter(map(shared.value.get, words, repeat(size - 1)), np.int64, len(words))
                np.add.at(pairs, np.r_[codes[-1], codes[:-1]] * size + codes, 1)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], names=["pair", "n"])

    # At most the square of ``size`` reaches the driver.
    counted = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size, np.int64)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(size, size)


def x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, fixed: int = 2, rounds: int = 10) -> np.ndarray:
    """Class of each word; the last ``fixed`` words keep classes of their own, which come last."""
    size = len(pairs)
    free = size - fixed
    classes = max(1, min(classes, free)) + fixed
    of = np.r_[np.arange(free) % (classes - fixed), np.arange(classes - fixed, classes)]
    member = np.eye(classes, dtype=np.int64)[of]
    after, before = pairs @ member, pairs.T @ member  # of each word: followers and predecessors by class
    table = member.T @ after
    for _ in range(rounds):
        moved = False
        for word in range(free):
            old, own = of[word], pairs[word, word]
            row, column = after[word].copy(), before[word].copy()
            row[old] -= own
            column[old] -= own
            table[old] -= row
            table[:, old] -= column
            table[old, old] -= own
            diagonal = np.diagonal(table)
            gain = (x_log_x(table + row) - x_log_x(table)).sum(axis=1) + (
                x_log_x(table.T + column) - x_log_x(table.T)).sum(axis=1)
            gain += (x_log_x(diagonal + row + column + own) - x_log_x(diagonal + row)
                     - x_log_x(diagonal + column) + x_log_x(diagonal))
            for totals, added in ((table.sum(axis=1), row.sum() + own), (table.sum(axis=0), column.sum() + own)):
                gain -= x_log_x(totals + added) - x_log_x(totals)
            new = int(gain[:classes - fixed].argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += row
            table[:, new] += column
            table[new, new] += own
            if new != old:
                of[word], moved = new, True
                for matrix, counts in ((after, pairs[:, word]), (before, pairs[word])):
                    matrix[:, old] -= counts
                    matrix[:, new] += counts
        if not moved:
            break
    return of


def count_neighbours(texts: DataFrame, classes: dict[bytes, int], marks: bytes, size: int) -> DataFrame:
    """Rows (word, found) for marked words without a class: how often each class comes before and after them.

    ``found`` holds pairs of 32-bit numbers, slot and count. Slots are the classes before, then those after; the last
    of the ``size`` classes is that of all words without one. A word has several rows, which add up.
    """
    shared = texts.sparkSession.sparkContext.broadcast((classes, marks))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def start() -> tuple[dict[bytes, int], list[np.ndarray]]:
            return defaultdict(numbers_from(size).__next__, shared.value[0]), [np.empty(0, np.int64)]

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            word, slot = np.divmod(keys, 2 * size)
            words = list(numbers)[len(shared.value[0]):]
            ends = np.searchsorted(word, np.arange(len(words) + 1))
            entries = np.stack([slot, n], axis=1).astype("<i4")
            kept = [i for i, x in enumerate(words) if is_marked(shared.value[1], x)]
            return pa.RecordBatch.from_arrays(
                [pa.array([words[i] for i in kept], pa.binary()),
                 pa.array([entries[ends[i]:ends[i + 1]].tobytes() for i in kept], pa.binary())], names=["word", "found"])

        numbers, found = start()
        held = 0
        for batch in batches:
            for text in texts_of(batch.column(0)):
                words = words_of(text)
                codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                kinds = np.minimum(codes, size - 1)
                new = np.flatnonzero(codes >= size)
                first = (codes[new] - size) * 2 * size
                found += [first + kinds[new - 1], first + size + kinds[new + 1]]  # the end is never new
                held += 2 * len(new)
                if held > NEIGHBOURS_TOGETHER or len(numbers) > COUNTED_TOGETHER:
                    yield counted()
                    numbers, found = start()
                    held = 0
        yield counted()

    return texts.mapInArrow(count, "word binary, found binary")


def join_classes(neighbours: DataFrame, table: np.ndarray) -> DataFrame:
    """(word, n, class) of words that occur often: the class that makes their neighbours likeliest, by the ``table`` of
    class pairs."""
    size = len(table)
    smooth = table[:, :-2] + ADDED, table[:-2].T + ADDED
    fit = np.concatenate([np.log(x / x.sum(axis=0)) for x in smooth])  # slots x classes
    shared = neighbours.sparkSession.sparkContext.broadcast(fit)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sums = pa.array([], pa.binary()), np.empty((0, size - 1))  # the last word may go on in the next batch

        def chosen(words: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
            n = sums[:, 0].astype(np.int64)
            best = sums[:, 1:].argmax(axis=1) if len(sums) else n
            return pa.RecordBatch.from_arrays(
                [words, pa.array(n), pa.array(best, pa.int32())], names=["word", "n", "class"]).filter(pa.array(n >= OFTEN))

        for batch in batches:
            if not batch.num_rows:
                continue
            found = batch.column(1).to_pylist()
            slots = np.zeros((batch.num_rows, 2 * size))
            entries = np.frombuffer(b"".join(found), "<i4").reshape(-1, 2)
            slots[np.repeat(np.arange(batch.num_rows), [len(x) // 8 for x in found]), entries[:, 0]] = entries[:, 1]
            words = pa.concat_arrays([words, batch.column(0)])
            sums = np.concatenate([sums, np.c_[slots[:, :size].sum(axis=1), slots @ shared.value]])
            starts = np.flatnonzero(np.r_[True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)])
            words, sums = words.take(pa.array(starts)), np.add.reduceat(sums, starts)
            yield chosen(words[:-1], sums[:-1])
            words, sums = words[-1:], sums[-1:]
        yield chosen(words, sums)

    return neighbours.repartition("word").sortWithinPartitions("word").mapInArrow(
        join, "word binary, n bigint, class int")


def rare_among(words: list[bytes], known: np.ndarray, classes: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words not ``known``, with the classes before and after each; -1 for a neighbour that isn't known either."""
    classes = np.where(known, classes, -1)
    rare = np.flatnonzero(~known)
    return [words[i] for i in rare], classes[rare - 1], classes[rare + 1]


def with_classes(rare: DataFrame, counts: DataFrame, other: int) -> DataFrame:
    """(row, n, class, before, after) of each word in rows (row, rare, before, after) as ``rare_among`` gives them.

    ``before`` is always a class then; ``after`` stays -1 where the next word has a row of its own.
    """
    each = rare.select("row", F.posexplode(F.arrays_zip("rare", "before", "after")).alias("place", "found")).select(
        "row", "place", F.col("found.rare").alias("word"), "found.before", "found.after")
    previous = F.lag("class").over(Window.partitionBy("row").orderBy("place"))
    return each.join(counts, "word", "left").withColumn("class", F.coalesce("class", F.lit(other))).select(
        "row", "n", "class", F.when(F.col("before") < 0, previous).otherwise(F.col("before")).alias("before"), "after")


def count_class_pairs(texts: DataFrame, counts: DataFrame, frequent: dict[bytes, int], marks: bytes, size: int) -> np.ndarray:
    """How often each class follows another. ``frequent`` has the classes of some words and the end, ``counts`` of all
    that occur often."""
    shared = texts.sparkSession.sparkContext.broadcast(ClassOf(frequent, marks, size - 1, size))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.list_(pa.binary()), *[pa.list_(pa.int32())] * 3, pa.list_(pa.int64()))

        def found(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                              names=["rare", "before", "after", "pair", "times"])

        pairs, class_of = np.zeros((size + 1) ** 2, np.int64), shared.value.__getitem__
        for batch in batches:
            rows = []
            for text in texts_of(batch.column(0)):
                words = words_of(text)
                classes = np.fromiter(map(class_of, words), np.int64, len(words))
                pairs += np.bincount(np.r_[classes[-1], classes[:-1]] * (size + 1) + classes, minlength=len(pairs))
                rare = rare_among(words, classes < size, classes)
                if rare[0]:
                    rows.append((*rare, None, None))
            yield found(rows)
        seen = np.flatnonzero(pairs)
        yield found([([], [], [], seen, pairs[seen])])

    passed = stored(texts.mapInArrow(
        find, "rare array<binary>, before array<int>, after array<int>, pair array<int>, times array<bigint>",
    ).withColumn("row", F.monotonically_increasing_id()), "lm-class-pairs")
    pair = lambda a, b: (F.col(a) * (size + 1) + F.col(b)).alias("pair")
    looked_up = with_classes(passed.where("pair IS NULL"), counts, size - 1)
    # At most one row for each pair of classes. Pairs with a word that was looked up were counted as pairs with class
    # ``size``, which the table leaves out.
    total = passed.select(F.explode(F.arrays_zip("pair", "times")).alias("found")).select("found.pair", "found.times").union(
        looked_up.select(pair("before", "class"), F.lit(1).alias("times"))).union(
        looked_up.where("after >= 0").select(pair("class", "after"), F.lit(1))).groupBy("pair").agg(F.sum("times").alias("n")).toArrow()
    table = np.zeros((size + 1) ** 2, np.int64)
    table[total["pair"].to_numpy()] = total["n"].to_numpy()
    return table.reshape(size + 1, size + 1)[:size, :size]


def most_frequent(counts: DataFrame, size: int) -> pa.Table:
    """The ``size`` most frequent words, most frequent first, with the other columns of ``counts``.

    Only words as frequent as the last of them are sorted, so few more than these reach the driver.
    """
    words = counts.where(F.length("word") > 0)
    steps = words.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    enough = np.searchsorted(np.cumsum(steps["words"].to_numpy()), size)
    least = steps["n"][min(int(enough), len(steps) - 1)].as_py() if len(steps) else 0
    found = words.where(F.col("n") >= least).toArrow()
    return found.sort_by([("n", "descending"), ("word", "ascending")]).slice(0, size)


@dataclass
class ClassModel:
    counts: DataFrame  # (word, n, class) of all training words
    tokens: int
    distinct: int
    frequent: dict[bytes, int]  # number of each frequent word, most frequent first
    marks: bytes  # of the words that occur often
    frequent_counts: np.ndarray
    word_class: np.ndarray  # of each frequent word
    log_transition: np.ndarray
    log_share: np.ndarray  # log10 of what a word's count is divided by, for each class


def train_class_model(docs: DataFrame, text_col: str = "text", clustered_words: int | None = None,
                      classes: int | None = None, shared_words: int = SHARED_WORDS) -> ClassModel:
    """Count the whole corpus, cluster its ``clustered_words`` most frequent words and let the others join them.

    Both numbers grow with the vocabulary unless given.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    counted = stored(count_words(texts), "word-counts")
    tokens, distinct, often = counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") >= OFTEN)).first()
    classes = classes or max(CLASSES, round(often ** (1 / 3)))
    head = most_frequent(counted, clustered_words or max(CLUSTERED_WORDS, CLUSTERED_PER_CLASS * classes))
    # Numbers in the table of pairs: the clustered words, the end, all other words.
    pairs = count_pairs(texts, {**{word: i for i, word in enumerate(head["word"].to_pylist())}, END: len(head)}, len(head) + 2)
    of = exchange(pairs, classes)
    n_classes, other = int(of[-1]) + 1, int(of[-1])
    member = np.eye(n_classes)[of]
    clustered = [(bytearray(word), n, int(c)) for word, n, c in zip(head["word"].to_pylist(), head["n"].to_pylist(), of)]
    ends = [(bytearray(END), int(pairs[:, -2].sum()), other - 1)] if tokens else []
    marks = mark_often(counted)
    neighbours = count_neighbours(texts, {**{bytes(w): c for w, _, c in clustered}, END: other - 1}, marks, n_classes)
    assigned = texts.sparkSession.createDataFrame(clustered + ends, "word binary, n bigint, class int")
    often = stored(join_classes(neighbours, member.T @ pairs @ member).union(assigned), "word-classes")
    # The remaining words share the last class.
    seldom = counted.where((F.col("n") < OFTEN) & (F.length("word") > 0)).join(F.broadcast(assigned), "word", "left_anti")
    counts = often.union(seldom.withColumn("class", F.lit(other)))
    top = most_frequent(counts, shared_words)
    words, word_class = top["word"].to_pylist(), top["class"].to_numpy().astype(np.int64)
    table = count_class_pairs(texts, counts, {**dict(zip(words, word_class.tolist())), END: other - 1}, marks, n_classes)
    totals = table.sum(axis=0)
    # Words without a class of their own may be new, so their class leaves room for one more.
    without = distinct - counts.where((F.col("class") < other - 1)).count()
    share = np.where(np.arange(n_classes) == other, totals + ADDED * without, totals)
    return ClassModel(
        counts, tokens, distinct, dict(zip(words, range(len(words)))), marks, top["n"].to_numpy().astype(float), word_class,
        np.log10((table + ADDED) / (table.sum(axis=1, keepdims=True) + ADDED * n_classes)),
        np.log10(np.maximum(share, ADDED)))


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_tokens, n_known (tokens seen in training), base_score and score, both log10 probabilities.

    ``base_score`` treats words as independent, with 0.1 added to each count and room for one unseen word;
    ``score`` is the class model's. Perplexity is 10 ** (-score / n_tokens). A null text is empty: its end
    alone. Repeated rows and rows without an id are scored like others; other columns are ignored.
    """
    spark = docs.sparkSession
    ends = spark.createDataFrame([(bytearray(END),)], "word binary").join(model.counts, "word", "left").first()["n"] or 0
    end_class, other = len(model.log_share) - 2, len(model.log_share) - 1
    # Of bounded size: the frequent words, and tables over classes.
    shared = spark.sparkContext.broadcast((ClassOf(model.frequent, model.marks, len(model.frequent), len(model.frequent) + 1),
                                           model.frequent_counts, model.word_class, model.log_transition, model.log_share))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, word_class, log_transition, log_share = shared.value
        clustered = np.append(word_class != other, False)
        # Two more entries for words that are not frequent: those that surely occur seldom, whose counts are added later,
        # and the others, whose counts and classes are.
        classes = np.append(word_class, [other, other])
        smoothed = np.append(np.log10(counts + ADDED), [0.0, 0.0])
        emission = np.append(np.where(clustered[:-1], np.log10(counts), smoothed[:-2]) - log_share[word_class],
                             [-log_share[other], 0.0])
        for batch in batches:
            rows = []
            for text in texts_of(batch.column(1)):
                words = words_of(text)
                codes = np.fromiter(map(frequent.__getitem__, words[:-1]), np.int64, len(words) - 1)
                path = np.r_[classes[codes], end_class]
                known = np.r_[codes <= len(counts), True]
                before = np.r_[end_class, path[:-1]]
                steps = log_transition[before, path][known & np.r_[True, known[:-1]]]
                seldom = [words[i] for i in np.flatnonzero(codes == len(counts))]
                rows.append((len(words), int((codes < len(counts)).sum()), smoothed[codes].sum(), steps.sum() + emission[codes].sum(),
                             seldom, *rare_among(words, known, path)))
            columns = list(zip(*rows)) or [()] * 8
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.binary()),
                     pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_tokens", "known", "logs", "path", "seldom", "rare", "before", "after"])

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *_, log_transition, log_share = shared.value
        for batch in batches:
            n, kind, before, after = (pc.fill_null(batch.column(i), 0).to_numpy(zero_copy_only=False) for i in range(1, 5))
            smoothed = np.log10(n + ADDED)
            path = np.where(kind == other, smoothed, np.log10(np.maximum(n, 1))) - log_share[kind]
            path += log_transition[before, kind] + np.where(after < 0, 0, log_transition[kind, after])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((n > 0).astype(np.int64)), pa.array(smoothed), pa.array(path)],
                names=["row", "known", "logs", "path"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    partial = stored(rows.mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, known bigint, logs double, path double, seldom array<binary>, "
        "rare array<binary>, before array<int>, after array<int>",
    ).withColumn("row", F.monotonically_increasing_id()), "lm-partial-scores")
    rare = with_classes(partial.select("row", "rare", "before", "after"), model.counts, other).mapInArrow(
        score_rare, "row bigint, known bigint, logs double, path double")
    # A word that occurs seldom adds the same to both scores.
    log = F.log10(F.coalesce("n", F.lit(0)) + ADDED)
    seldom = partial.select("row", F.explode("seldom").alias("word")).join(model.counts.where(F.col("n") < OFTEN), "word", "left").select(
        "row", F.col("n").isNotNull().cast("bigint").alias("known"), log.alias("logs"), log.alias("path"))
    rare = rare.union(seldom).groupBy("row").agg(
        F.sum("known").alias("rare_known"), F.sum("logs").alias("rare_logs"), F.sum("path").alias("rare_path"))
    end_log = float(np.log10(ends + ADDED))
    room = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    return partial.drop("seldom", "rare", "before", "after").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * room).alias("base_score"),
        (F.col("path") + F.coalesce("rare_path", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learnt from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = train_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
