"""Language identification with a string kernel.

Two texts are as similar as the n-grams of 1 to 4 bytes that both hold, however
often (the blended-spectrum presence kernel, normalised). A kernel ridge
regression, one language against the rest, is fitted in the space that a few
landmark texts span (Nyström's method). As all of this is linear in a text's
n-grams, a batch is scored by one product of its n-gram matrix with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storing import stored
from shoplytics.llm.wordbytes import slices, text_bytes

#: n-grams are hashed into so many columns.
COLUMNS = 1 << 15
LONGEST = 4
#: Texts whose n-gram matrix is held at once (32 MB).
TEXTS_AT_ONCE = 1024
#: Bounds of the sample that the model is fitted on: texts per language, and landmarks in all.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3
#: Languages whose counts are sent to all executors; more than these are joined by a shuffle.
MOST_BROADCAST = 10_000

UNKNOWN = "und"
HAS_LETTER = r"\p{L}"

# bytes that are no letters count as a space; those of other alphabets stay
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:65] = _LETTER[91:97] = _LETTER[123:128] = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-gram columns x languages


def _held_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, column) of every n-gram that a text holds, in order of text."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    # a space before each text, and one for each run of bytes that are no letters
    letters = np.insert(_LETTER[data], offsets[:-1], 32)
    starts = offsets[:-1] + np.arange(len(texts))
    keep = letters != 32
    keep[1:] |= letters[:-1] != 32
    keep[starts] = True
    text = np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)[keep]
    gram = letters[keep].astype(np.uint32)
    held = np.zeros((len(texts), COLUMNS), dtype=bool)
    code = gram
    for n in range(1, LONGEST + 1):
        if n > 1:
            code = (code[:-1] << np.uint32(8)) | gram[n - 1 :]
        mixed = (code + np.uint32(n)) * np.uint32(2654435761)
        whole = text[: len(code)] == text[n - 1 :]
        held[text[: len(code)][whole], (mixed >> np.uint32(17))[whole]] = True
    return np.divmod(np.flatnonzero(held), COLUMNS)


def fit(presence: np.ndarray, language: np.ndarray, languages: list[str]) -> LanguageModel:
    """A model of texts given as a bool matrix of the n-grams they hold and language numbers."""
    size = np.sqrt(np.maximum(presence.sum(1), 1)).astype(np.float32)
    rank = np.zeros(len(language), dtype=int)  # landmarks are taken from each language in turn
    for k in range(len(languages)):
        rank[language == k] = np.arange((language == k).sum())
    chosen = np.argsort(rank, kind="stable")[:LANDMARKS]
    landmarks = presence[chosen] / size[chosen, None]
    kernel = np.concatenate([(presence[a : a + 256].astype(np.float32) @ landmarks.T)
                             for a in range(0, len(presence), 256)]) / size[:, None]
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    good = values > 1e-6 * values.max()
    basis = vectors[:, good] / np.sqrt(values[good])
    mapped = kernel @ basis
    # languages weigh the same, however many texts they have
    weight = 1.0 / np.bincount(language, minlength=len(languages))[language]
    target = (language[:, None] == np.arange(len(languages))).astype(float)
    left = mapped.T @ (mapped * weight[:, None]) + RIDGE * np.eye(good.sum())
    solved = np.linalg.solve(left, mapped.T @ (target * weight[:, None]))
    return LanguageModel(languages, (landmarks.T @ (basis @ solved)).astype(np.float32))


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                    order_column: str = "doc_id") -> LanguageModel | None:
    """Fit a model on up to TEXTS_PER_LANGUAGE texts of each language, taken by a hash of their ids.

    Rows without a letter or a language don't count; None if no row is left.
    """
    order = F.xxhash64(F.col(order_column), F.lit(7))
    rows = docs.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(HAS_LETTER)).select(
        F.col(text_column).alias("text"), F.col(language_column).alias("language"), order.alias("order"))
    counts = stored(rows.groupBy("language").count())
    counts = F.broadcast(counts) if counts.count() <= MOST_BROADCAST else counts
    # twice as many as needed, before they are put in order
    likely = F.pmod("order", F.lit(1_000_000)) * F.col("count") <= 2_000_000 * TEXTS_PER_LANGUAGE
    place = F.row_number().over(Window.partitionBy("language").orderBy("order"))
    some = (rows.join(counts, "language").where(likely)
            .withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE).select("language", "text"))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXTS_AT_ONCE):
            held = np.zeros((batch.num_rows, COLUMNS), dtype=bool)
            held[_held_ngrams(batch.column("text"))] = True
            bits = [row.tobytes() for row in np.packbits(held, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("language"), pa.array(bits, pa.binary())], names=["language", "bits"])

    sample = some.mapInArrow(presence, "language string, bits binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["language", "bits"])
    languages = sorted(sample.language.unique())
    bits = np.frombuffer(b"".join(sample.bits), dtype=np.uint8).reshape(len(sample), -1)
    return fit(np.unpackbits(bits, axis=1).astype(bool), np.searchsorted(languages, sample.language.to_numpy(str)), languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text",
                       language_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """docs with the language of each whole text and a score from 0 to 1.

    A null text, one without a letter, and every text if there is no model, is
    UNKNOWN with score 0. Columns that bear the names of the new ones give way.
    """
    names = [c for c in docs.columns if c not in (language_column, score_column)]
    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    place = names.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        numbered = (b.rename_columns([str(i) for i in range(b.num_columns)]) for b in batches)
        for batch in slices(numbered, str(place), TEXTS_AT_ONCE):
            texts = batch.column(place)
            lettered = pc.fill_null(pc.match_substring_regex(texts, HAS_LETTER), False).to_numpy(zero_copy_only=False)
            if known is None:
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                lettered[:] = False
            else:
                text, column = _held_ngrams(texts)
                size = np.bincount(text, minlength=len(texts))
                sums = np.add.reduceat(known.weights[column], np.cumsum(size) - size, axis=0)
                scores = np.clip(sums / np.sqrt(size)[:, None], 0, 1)
                best, score = scores.argmax(1), scores.max(1).astype(float)
            languages = np.array([*(known.languages if known else []), UNKNOWN], dtype=object)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages[np.where(lettered, best, -1)], pa.string()),
                 pa.array(np.where(lettered, score, 0.0))], names=[*names, language_column, score_column])

    schema = rows.select("*").schema.add(language_column, "string").add(score_column, "double")
    return rows.mapInArrow(identify, schema)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row is held out: the CRC-32 of its id as text leaves the remainder fold."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))
