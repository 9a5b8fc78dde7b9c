"""SentencePiece encoding and decoding in batches with numpy.

Encoding is a Viterbi search over word ends. Words of equal length advance
together: at each end, the hashes of the substrings that stop there probe the
sorted keys of the vocabulary, and a backpointer is kept to the best piece. For
a vocabulary of merges, the best piece is the one that the merges themselves
would end the word's beginning with. There is exactly one: the longest piece
that no merge joins with the end of what stands before it. So the ids equal
those of the sentencepiece library.

A word is a run of spaces with what follows up to the next space, or a control
character. Merges never reach across words. Words are encoded once for a slice of texts, and
remembered for the next ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shoplytics.llm.wordbytes import mixed, slices, span_hash, span_sums, text_bytes

SPACE = "▁"
#: Longer words are left to the library, as few words share their length.
LONGEST_WORD = 64
#: Words that a worker process remembers, from one task to the next.
MOST_KNOWN = 1 << 21

#: First bits of a key that tell most substrings that are no pieces.
KEY_BITS = 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_NEVER = 1 << 40


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices starts[i] .. starts[i] + lengths[i] - 1 for all i in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PieceVocabulary:
    """Pieces of a SentencePiece model of type BPE, with what the search needs of them."""

    def __init__(self, model: bytes):
        self.model = model
        self.known: dict[str, np.ndarray] = {}
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(count)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(count)]
        self.byte_ids = np.full(256, library.unk_id(), dtype=np.int32)
        texts = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in range(count)]
        for i in range(count):
            if library.is_byte(i):
                value = int(names[i][3:-1], 16)
                self.byte_ids[value], texts[i] = i, bytes([value])
                special[i] = True
        self.pieces = pa.array(texts, pa.binary())
        ids = {names[i]: i for i in range(count) if not special[i]}
        self.longest = max(map(len, ids))
        if any(c not in ids for c in set("".join(ids))) or any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces must consist of known characters, with spaces in front only")
        self.controls = np.array([c < 32 and chr(c) not in ids for c in range(256)])

        # when each piece is made: characters first, then merges from the best score on
        order = sorted((i for p, i in ids.items() if len(p) > 1), key=lambda i: -library.get_score(i))
        self.made = np.full(count + 1, -1, dtype=np.int64)
        self.made[order] = np.arange(len(order))
        self.left, self.right = np.full((2, count + 1), -1, dtype=np.int64)
        whole = set()
        for i in order:
            parts = self._merged(names[i], ids)
            if parts:
                self.left[i], self.right[i] = ids[parts[0]], ids[parts[1]]
                whole.add(i)
        pairs = sorted((ids[p[:k]] * (count + 1) + ids[p[k:]], self.made[i]) for p, i in ids.items()
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs, self.pair_made = np.array(pairs, dtype=np.int64).T.copy()
        reached = [p for p, i in ids.items() if len(p) == 1 or i in whole]
        keys = np.array([self._keys(np.array([list(map(ord, p))], dtype=np.uint64))[0, -1, 0] for p in reached])
        by_key = np.argsort(keys)
        self.keys, self.key_ids = keys[by_key], np.array([ids[p] for p in reached])[by_key]
        # whether any key begins with these bits, which spares most substrings the search
        self.begun = np.zeros(1 << KEY_BITS, dtype=bool)
        self.begun[self.keys >> _U(64 - KEY_BITS)] = True
        self.unknown = count

    def _merged(self, piece: str, ids: dict[str, int]) -> tuple[str, str] | None:
        """The two parts that the last merge joins to the piece; None if merges don't lead to it."""
        parts = list(piece)
        while len(parts) > 1:
            joined = [self.made[ids[a + b]] if a + b in ids else _NEVER for a, b in zip(parts, parts[1:])]
            k = int(np.argmin(joined)) if len(joined) > 1 else 0
            if joined[k] == _NEVER:
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return None

    @staticmethod
    def _keys(words: np.ndarray) -> np.ndarray:
        """Keys [word, end - 1, start] of all substrings of a matrix of code points."""
        count, length = words.shape
        sums = np.zeros((count, length + 1), dtype=np.uint64)
        for i in range(length):
            sums[:, i + 1] = sums[:, i] * _BASE + words[:, i] + _U(1)
        powers = np.cumprod(np.r_[_U(1), np.full(length, _BASE)].astype(np.uint64), dtype=np.uint64)
        size = np.arange(1, length + 1)[:, None] - np.arange(length)[None, :]
        return mixed(sums[:, 1:, None] - sums[:, None, :-1] * powers[np.maximum(size, 0)])

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge ever joins the end of piece a with the beginning of piece b, for each pair."""
        apart = np.ones(len(a), dtype=bool)
        a, b, at = a.copy(), b.copy(), np.arange(len(a))
        until_a, until_b = np.full((2, len(a)), _NEVER)
        while len(at):
            code = a * (self.unknown + 1) + b
            found = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            joined = np.where(self.pairs[found] == code, self.pair_made[found], _NEVER)
            # of two equal merges the left one comes first
            bad = (joined < until_a) & (joined <= until_b) & (joined < _NEVER)
            apart[at[bad]] = False
            # step back to before the later of the two was made
            undo_a = self.made[a] > self.made[b]
            until_a = np.where(undo_a, self.made[a], until_a)
            until_b = np.where(undo_a, until_b, self.made[b])
            on = ~bad & ((self.made[a] >= 0) | (self.made[b] >= 0))
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            until_a, until_b, at = until_a[on], until_b[on], at[on]
        return apart

    def _search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pieces, counts) of words of one length, given as rows of code points; unknown characters as -1 - code."""
        count, length = words.shape
        keys = self._keys(words)
        last = np.full((length + 1, count), -1, dtype=np.int64)
        size = np.ones((length + 1, count), dtype=np.int64)
        for end in range(1, length + 1):
            left = np.arange(count)
            for n in range(min(end, self.longest), 0, -1):
                key = keys[left, end - 1, end - n]
                likely = np.flatnonzero(self.begun[key >> _U(64 - KEY_BITS)])
                if not len(likely):
                    continue
                found = np.minimum(np.searchsorted(self.keys, key[likely]), len(self.keys) - 1)
                same = self.keys[found] == key[likely]
                fits = np.zeros(len(left), dtype=bool)
                fits[likely[same]] = True
                some, piece = left[fits], self.key_ids[found[same]]
                if n < end and len(some):
                    good = self._stay_apart(last[end - n, some], piece)
                    fits[np.flatnonzero(fits)[~good]] = False
                    some, piece = some[good], piece[good]
                last[end, some], size[end, some] = piece, n
                left = left[~fits]
                if not len(left):
                    break
            last[end, left] = self.unknown
        out, counts = np.zeros((count, length), dtype=np.int64), np.zeros(count, dtype=np.int64)
        at, row = np.full(count, length), np.arange(count)
        while len(row):
            piece = last[at[row], row]
            counts[row] += 1
            out[row, length - counts[row]] = np.where(piece == self.unknown, -1 - words[row, at[row] - 1].astype(np.int64), piece)
            at[row] -= size[at[row], row]
            row = row[at[row] > 0]
        return out, counts

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Piece ids of each word; spaces stand for themselves."""
        result: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        lengths = np.array(list(map(len, words)))
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        for group in np.split(order, cuts) if len(words) else []:
            length = lengths[group[0]]
            if length > LONGEST_WORD:
                library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
                for i in group:
                    # the library puts a space before each text, here one after a character that nothing merges with
                    ids = library.encode(words[i][1:] if words[i][0] == " " else "\0" + words[i])
                    skip = 0 if words[i][0] == " " else len(library.encode("\0"))
                    result[i] = np.array(ids[skip:], dtype=np.int32)
                continue
            step = max(1, (1 << 21) // int(length * length))
            for k in range(0, len(group), step):
                some = group[k : k + step]
                text = "".join(words[i] for i in some).replace(" ", SPACE)
                codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).reshape(-1, length).astype(np.uint64)
                pieces, counts = self._search(codes)
                for i, row, first, new in zip(some, pieces.astype(np.int32), length - counts, pieces.min(axis=1) < 0):
                    row = row[first:]
                    if new:
                        row = np.concatenate([[p] if p >= 0 else self.byte_ids[list(chr(-1 - p).encode())] for p in row])
                    result[i] = row.astype(np.int32, copy=False)
        return result

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text; words are remembered from one call to the next. A null text has null ids."""
        known = self.known
        data, offsets = text_bytes(pc.replace_substring(texts, SPACE, " "))
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], 32)  # every text begins with a space
        offsets = offsets + np.r_[0, np.cumsum(np.diff(offsets) > 0)]
        space, control = data == 32, self.controls[data]
        first = np.ones(len(data), dtype=bool)
        first[1:] = (space[1:] & ~space[:-1]) | control[1:] | control[:-1]
        first[offsets[filled]] = True
        start = np.flatnonzero(first)
        end = np.r_[start[1:], len(data)].astype(np.int64)[: len(start)]
        word, at, which = np.unique(span_hash(span_sums(data), start, end), return_index=True, return_inverse=True)
        if len(known.setdefault("hash", np.zeros(0, np.uint64))) > MOST_KNOWN:
            known.clear()
        held = known.setdefault("hash", np.zeros(0, np.uint64))
        at_held = np.searchsorted(held, word)
        new = np.ones(len(word), dtype=bool)
        if len(held):
            new = held[np.minimum(at_held, len(held) - 1)] != word
        if new.any() or not len(held):
            raw = data.tobytes()
            ids = self.encode_words([raw[start[i] : end[i]].decode() for i in at[new]])
            flat = known.setdefault("ids", np.zeros(0, np.int32))
            sizes = np.array(list(map(len, ids)), dtype=np.int64)
            begin = len(flat) + np.cumsum(sizes) - sizes
            known["ids"] = np.concatenate([flat, *ids])
            place = at_held[new]
            for name, values in (("hash", word[new]), ("begin", begin), ("size", sizes)):
                known[name] = np.insert(known.get(name, np.zeros(0, values.dtype)), place, values)
        entry = np.searchsorted(known["hash"], word)[which]
        size = known["size"][entry]
        ids = known["ids"][_ragged(known["begin"][entry], size)]
        ends = np.r_[0, np.cumsum(size)][np.searchsorted(start, offsets)]
        result = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
        return pc.if_else(texts.is_valid(), result, None) if texts.null_count else result

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Texts of lists of ids; bytes that are no UTF-8 become U+FFFD."""
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())]
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.pieces.take(ids.flatten())), b"")
        texts = [text.decode("utf-8", "replace").removeprefix(" ") for text in joined.to_pylist()]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "piece_ids") -> DataFrame:
    """docs with the piece ids of each whole text; null for a null text, none for an empty one."""
    return _mapped(docs, model, text_column, ids_column, ArrayType(IntegerType()), PieceVocabulary.encode)


def decode_texts(docs: DataFrame, model: bytes, ids_column: str = "piece_ids", text_column: str = "decoded") -> DataFrame:
    """docs with the text of each list of piece ids; null for a null list."""
    return _mapped(docs, model, ids_column, text_column, "string", PieceVocabulary.decode)


def _mapped(docs: DataFrame, model: bytes, source: str, target: str, kind, change) -> DataFrame:
    """docs with a column made from another one, batch by batch; a column of its name gives way."""
    names = [c for c in docs.columns if c != target]
    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    place = names.index(source)
    shared = docs.sparkSession.sparkContext.broadcast(PieceVocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = (b.rename_columns([str(i) for i in range(b.num_columns)]) for b in batches)
        for batch in slices(numbered, str(place)):
            made = change(shared.value, batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*names, target])

    return rows.mapInArrow(run, rows.select("*").schema.add(target, kind))
