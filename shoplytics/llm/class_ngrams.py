"""Scores of texts by a class-based bigram model (Brown's).

A word's probability is that of its class after the class before it, times its
share of its class. Classes are found by exchange clustering: words move to the
class that makes the training text likeliest, one after the other, until few
moves are left. This is done for the most frequent words, with groups of endings
in place of all others. Then each other training word moves to the class that
makes its own occurrences likeliest, by the classes counted before and after it.

Counts and classes cover every training word. Those of the frequent words go to
all executors; the other words of a text are joined with theirs by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shoplytics.llm.storing import stored
from shoplytics.llm.wordbytes import Words, find_words, mixed, slices, text_bytes

CLASSES = 48
#: Words that are clustered first, groups of endings that stand for the others meanwhile.
OWN_WORDS, ENDINGS = 1000, 250
#: Words whose counts and classes are sent to all executors (3 MB).
FREQUENT = 1 << 17
SWEEPS = 10
#: Added to every count, of a word and of a transition.
WORD_PRIOR, STEP_PRIOR = 0.1, 0.5
#: Word counts that a task holds before it sends them on.
COUNTS_AT_ONCE = 1 << 21

END = OWN_WORDS + ENDINGS  # the unit of the end of a text
RARE = 64  # above all classes


class ClassModel(NamedTuple):
    words: np.ndarray    # hashes of the frequent words, in order
    counts: np.ndarray   # their training counts
    classes: np.ndarray  # their classes
    endings: np.ndarray  # class by group of endings, for words that were not learned
    uses: np.ndarray     # training tokens by class
    kinds: np.ndarray    # different training words by class
    texts: int


def _endings(words: Words) -> np.ndarray:
    """Group of each word by its last three bytes."""
    code = np.zeros(len(words.end), dtype=np.uint64)
    for k in (1, 2, 3):
        at = words.end - k
        code = code * np.uint64(257) + np.where(at >= words.start, words.data[np.maximum(at, 0)], 0).astype(np.uint64) + np.uint64(k)
    return (mixed(code) % np.uint64(ENDINGS)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) for every distinct word of texts(text); words are 64-bit hashes."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        word, n = map(np.concatenate, zip(*parts))
        word, which = np.unique(word, return_inverse=True)
        return word, np.bincount(which, weights=n, minlength=len(word)).astype(np.int64)

    def batch_of(word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True)
            parts.append(merged([(words.hash, np.ones(len(words.hash)))]))
            held += len(parts[-1][0])
            if held > COUNTS_AT_ONCE:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if 2 * held > COUNTS_AT_ONCE:
                    yield batch_of(*parts[0])
                    parts, held = [], 0
        if parts:
            yield batch_of(*merged(parts))

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _places(words: Words, known: np.ndarray) -> np.ndarray:
    """Place of every word among the known ones, or -1."""
    if not len(known):
        return np.full(len(words.hash), -1)
    at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    return np.where(known[at] == words.hash, at, -1)


def _units(words: Words, place: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Unit of every word: its own one, or that of its ending."""
    unit, held = OWN_WORDS + _endings(words), place >= 0
    held[held] = own[place[held]] >= 0
    unit[held] = own[place[held]]
    return unit


def _with_ends(unit: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Units of all texts in a row, each text between two ends (that of the text before counts)."""
    return np.insert(unit, np.r_[0, np.cumsum(per_text)], END)


def _pair_table(rows: DataFrame, side: int) -> np.ndarray:
    """The sums of rows(pair, n) as a square table."""
    pairs = rows.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(side * side)
    table[pairs.pair.to_numpy(np.int64)] = pairs.n.to_numpy(float)
    return table.reshape(side, side)


def _pairs(table: np.ndarray) -> pa.RecordBatch:
    pair = np.flatnonzero(table)
    return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(table[pair])], names=["pair", "n"])


def count_neighbours(texts: DataFrame, known: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one in texts(text)."""
    side = END + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(side * side, dtype=np.int64)
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True)
            row = _with_ends(_units(words, _places(words, known), own), words.per_text)
            table += np.bincount(row[:-1] * side + row[1:], minlength=side * side)
        yield _pairs(table)

    return _pair_table(texts.mapInArrow(count, "pair long, n long"), side)


def exchange_classes(follows: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Class of each unit; the last unit has a class of its own, the last one."""
    f = lambda x: x * np.log(np.maximum(x, 1))
    units = len(follows)
    label = np.empty(units, dtype=int)
    label[np.argsort(-follows.sum(1), kind="stable")] = np.arange(units) % (classes - 1)
    label[-1] = classes - 1
    member = np.eye(classes)[label]
    after, before = follows @ member, (member.T @ follows).T  # unit x class on either side
    table = member.T @ after
    moving = [w for w in np.argsort(-follows.sum(1), kind="stable") if w != units - 1 and follows[w].sum() + follows[:, w].sum()]
    for _ in range(SWEEPS):
        moves = 0
        for w in moving:
            old, twice = label[w], follows[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= twice
            left[old] -= twice
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= twice
            known = f(table)
            rows, columns = f(table + right) - known, f(table + left[:, None]) - known
            corner = np.diagonal(table)
            gain = (rows.sum(1) - np.diagonal(rows) + columns.sum(0) - np.diagonal(columns)
                    + f(corner + right + left + twice) - f(corner))
            for sums, more in ((table.sum(1) + left, right.sum() + twice), (table.sum(0) + right, left.sum() + twice)):
                gain -= f(sums + more) - f(sums)
            new = int(gain[:-1].argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += twice
            if new != old:
                label[w] = new
                after[:, old] -= follows[:, w]
                after[:, new] += follows[:, w]
                before[:, old] -= follows[w]
                before[:, new] += follows[w]
                moves += 1
        if moves <= len(moving) // 100:
            break
    return label


def _log_steps(steps: np.ndarray) -> np.ndarray:
    """log10 probability of a class after another, from how often it follows."""
    return np.log10((steps + STEP_PRIOR) / (steps.sum(1, keepdims=True) + STEP_PRIOR * CLASSES))


def likeliest_classes(texts: DataFrame, known: np.ndarray, own: np.ndarray, label: np.ndarray, follows: np.ndarray) -> DataFrame:
    """(word, class, n) for every word of texts(text) that has no unit of its own.

    A word's class is the one that makes its occurrences likeliest between the
    classes before and after them, which are those of the units in label.
    """
    member = np.eye(CLASSES)[label]
    steps = _log_steps(member.T @ follows @ member)
    share = np.log10(np.maximum(follows.sum(0) @ member, 1))
    # the class before a word is its context d, the class after it CLASSES + d
    likelihood = np.concatenate([steps - share, steps.T])[:, :-1]
    contexts = 2 * CLASSES
    shared = texts.sparkSession.sparkContext.broadcast((known, own))

    def batch_of(word: np.ndarray, per_word: np.ndarray, context: np.ndarray, n: np.ndarray | int) -> pa.RecordBatch:
        """One row per word, with how often it has each context: n * contexts + context."""
        held = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(per_word)].astype(np.int32)), pa.array((n * contexts + context).astype(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), held], names=["word", "held"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = shared.value
        table = np.zeros(len(known) * contexts, dtype=np.int32)
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True)
            place = _places(words, known)
            kind = label[_with_ends(_units(words, place, own), words.per_text)]
            at = np.arange(len(place)) + words.text + 1  # an end stands before each text
            around = np.stack([kind[at - 1], CLASSES + kind[at + 1]], axis=1)
            rare = place < 0
            np.add.at(table, (place[:, None] * contexts + around)[~rare].ravel(), 1)
            yield batch_of(words.hash[rare], np.full(rare.sum(), 2), around[rare].ravel(), 1)
        for start in range(0, len(known), 1 << 14):
            part = table[start * contexts : (start + (1 << 14)) * contexts].reshape(-1, contexts)
            met = (own[start : start + len(part)] < 0) & part.any(1)
            part = part[met]
            word, context = np.nonzero(part)
            yield batch_of(known[start : start + len(met)][met], np.count_nonzero(part, axis=1), context, part[word, context])

    def chosen(word: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(word), pa.array((table @ likelihood).argmax(1).astype(np.int32)),
             pa.array(table[:, :CLASSES].sum(1).astype(np.int64))], names=["word", "class", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sums = np.zeros(0, dtype=np.int64), np.zeros((0, contexts))  # a word may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            held = batch.column("held")
            n, context = np.divmod(held.flatten().to_numpy().astype(np.int64), contexts)
            word, row = np.unique(np.r_[last, batch.column("word").to_numpy()], return_inverse=True)
            row = np.repeat(row[len(last):], held.value_lengths().to_numpy())
            table = np.bincount(row * contexts + context, weights=n, minlength=len(word) * contexts).reshape(-1, contexts)
            table[: len(last)] += sums
            yield chosen(word[:-1], table[:-1])
            last, sums = word[-1:], table[-1:]
        yield chosen(last, sums)

    rows = texts.mapInArrow(count, "word long, held array<int>")
    return rows.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, class int, n long")


def is_frequent(counts: DataFrame, limit: int) -> Column:
    """Whether a row of counts(word, n) is among the limit most frequent ones, or about as many if ties are cut by hash."""
    sizes = counts.groupBy("n").count().toArrow()
    n, size = (sizes.column(c).to_numpy() for c in ("n", "count"))
    order = np.argsort(-n)
    n, above = n[order], np.cumsum(size[order])
    k = int(np.searchsorted(above, limit, side="right"))  # the first count whose words don't all fit
    if k == len(n):
        return F.lit(True)
    room = limit - (int(above[k - 1]) if k else 0)
    share = room * (1 << 30) // int(size[order][k])
    return (F.col("n") > int(n[k])) | ((F.col("n") == int(n[k])) & (F.pmod("word", F.lit(1 << 30)) < share))


def fit_classes(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """A model of texts(text), and (word, class, n) for all words but the OWN_WORDS most frequent ones."""
    every = stored(count_words(texts))
    frequent = is_frequent(every, FREQUENT)
    top = every.where(frequent).toArrow()
    known, counts = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(known)
    known, counts = known[order], counts[order]
    own = np.full(len(known), -1)
    most = np.argsort(-counts, kind="stable")[:OWN_WORDS]
    own[most] = np.arange(len(most))
    first = own >= 0
    follows = count_neighbours(texts, known[first], own[first])
    label = exchange_classes(follows)
    others = stored(likeliest_classes(texts, known, own, label, follows))

    classes = label[own]
    found = others.where(frequent).toArrow()
    classes[np.searchsorted(known, found.column("word").to_numpy().view(np.uint64))] = found.column("class").to_numpy()
    number = texts.count()
    uses = np.bincount(classes[first], weights=counts[first], minlength=CLASSES)
    kinds = np.bincount(classes[first], minlength=CLASSES)
    for r in others.groupBy("class").agg(F.count("*").alias("kinds"), F.sum("n").alias("uses")).collect():
        uses[r["class"]] += r.uses
        kinds[r["class"]] += r.kinds
    uses[-1], kinds[-1] = number, number > 0  # the end of a text
    return ClassModel(known, counts, classes, label[OWN_WORDS:END], uses, kinds, number), others


def _coded(rows: DataFrame, model: ClassModel) -> DataFrame:
    """rows with their texts replaced by the classes of their tokens, a byte each.

    RARE is added to the class of a word that is none of the frequent ones; rare
    lists these words. log_count is the sum over the other tokens.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        log_count, log_texts = np.log10(m.counts + WORD_PRIOR), np.log10(m.texts + WORD_PRIOR)
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True)
            place = _places(words, m.words)
            rare = place < 0
            kind = np.empty(len(place), dtype=np.uint8)
            kind[~rare] = m.classes[place[~rare]]
            kind[rare] = m.endings[_endings(words)[rare]] + RARE
            ends = np.cumsum(words.per_text)
            n_rare = np.bincount(words.text[rare], minlength=batch.num_rows)
            sums = np.bincount(words.text[~rare], weights=log_count[place[~rare]], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("row", "id", "held_out")), pa.array(words.per_text - n_rare + (m.texts > 0)), pa.array(sums + log_texts),
                _binary(np.insert(kind, ends, CLASSES - 1), np.r_[0, np.cumsum(words.per_text + 1)]),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_rare)].astype(np.int32)), pa.array(words.hash[rare].view(np.int64))),
            ], names=["row", "id", "held_out", "n_known", "log_count", "classes", "rare"])

    return rows.mapInArrow(code, rows.drop("text").schema.add("n_known", "long").add("log_count", "double")
                           .add("classes", "binary").add("rare", ArrayType(LongType())))


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _filled(coded: DataFrame, others: DataFrame) -> DataFrame:
    """coded with the classes and counts of its rare words looked up in others(word, class, n).

    Words that were not learned keep the class of their ending.
    """
    found = (coded.select("row", F.posexplode("rare").alias("at", "word")).join(others, "word")
             .groupBy("row").agg(F.collect_list(F.struct("at", "class", "n")).alias("found")))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes"):
            data, offsets = text_bytes(batch.column("classes"))
            rare = np.flatnonzero(data >= RARE)
            data = data % RARE
            first, found = np.searchsorted(rare, offsets[:-1]), batch.column("found")
            text = np.repeat(np.arange(len(found)), pc.fill_null(found.value_lengths(), 0).to_numpy())
            at, kind, n = (x.to_numpy() for x in found.flatten().flatten())
            at = first[text] + at
            data[rare[at]] = kind
            count = np.zeros(len(rare))
            count[at] = n
            sums = np.bincount(np.searchsorted(offsets, rare, side="right") - 1, weights=np.log10(count + WORD_PRIOR), minlength=len(found))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("held_out"), pa.array(batch.column("n_known").to_numpy() + np.bincount(text, minlength=len(found))),
                pa.array(batch.column("log_count").to_numpy() + sums), _binary(data, offsets),
            ], names=["id", "held_out", "n_known", "log_count", "classes"])

    rows = coded.drop("rare").join(found, "row", "left")
    return rows.mapInArrow(fill, rows.drop("row", "found").schema)


def _steps_of(data: np.ndarray) -> np.ndarray:
    """Number of each step from one class to the next; texts begin after an end."""
    return np.r_[CLASSES - 1, data[:-1]].astype(np.int64) * CLASSES + data


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of docs.

    Rows where the column training holds are learned from; all are scored. A
    text's tokens are its words, A-Z in lower case, and its end. n_known counts
    those that the training texts hold. base_score is the log10 probability of
    the tokens by their counts alone, score that by the class model. A null text
    is an empty one. Rows that repeat an id are scored one by one.
    """
    model, others = fit_classes(docs.where(training).select(F.col(text_column).alias("text")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       (~training).alias("held_out"), F.col(text_column).alias("text"))
    filled = stored(_filled(stored(_coded(rows, model)), others))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for batch in slices(batches, "classes"):
            table += np.bincount(_steps_of(text_bytes(batch.column("classes"))[0]), minlength=len(table))
        yield _pairs(table)

    learned = filled.where(~F.col("held_out")).select("classes")
    steps = _log_steps(_pair_table(learned.mapInArrow(count, "pair long, n long"), CLASSES))
    # a word's share of its class is its count divided by the size of the class
    gain = (steps - np.log10(model.uses + WORD_PRIOR * (model.kinds + 1))).ravel()
    total = int(model.uses.sum())
    divisor = float(np.log10(total + WORD_PRIOR * (model.kinds.sum() + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes"):
            data, offsets = text_bytes(batch.column("classes"))
            n, log_count = np.diff(offsets), batch.column("log_count").to_numpy()
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("held_out"), pa.array(n), batch.column("n_known"), pa.array(np.full(len(n), total)),
                pa.array(log_count - n * divisor), pa.array(log_count + np.add.reduceat(gain[_steps_of(data)], offsets[:-1])),
            ], names=[id_column, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = (filled.select(F.col("id").alias(id_column), "held_out").schema.add("n_tokens", "long").add("n_known", "long")
              .add("train_tokens", "long").add("base_score", "double").add("score", "double"))
    return filled.mapInArrow(score, schema)
