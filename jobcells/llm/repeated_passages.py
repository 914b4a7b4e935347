"""Passages that repeat across documents, found by recompression, and texts without them.

Recompression shortens a sequence in rounds.  In each, a run of one symbol and
then every pair of a left and a right symbol become one new symbol.  A name is
a digest of what it stands for, so every task names alike without a shared
dictionary, and equal passages get equal symbols inside, whatever surrounds
them.  Each symbol knows the words that decide it.  A window of words is
anchored at the longest symbol decided by its words alone, so equal windows
have equal anchors; one without such a symbol is its own anchor.

Documents are dealt into blocks of bounded size.  First the blocks exchange
their anchors, once each.  Only windows whose anchor occurs in other places
are then exchanged as 88-bit digests of all their words, which settles which
document has a window first.  Copies within a block cost one row, so a passage
that every document has costs one row for each block.

Odd rows: a null or empty text has no words.  Rows without an id come after
all others.  Repeated rows have equal ids and leave each other alone.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from jobcells.llm.common import read_documents

WINDOW_WORDS = 13
ROUNDS = 2
BLOCK_CHARS = 4_000_000
#: A word counts this much and its characters up to half as much again, so more words beat longer ones: they are rarer together.
WORD_SIZE = 42
NO_ID = np.iinfo(np.int64).max
#: A row of what blocks send: their number below 24 bits of the key, the key's other 64 bits, and the smallest id of a document that has it.
SENT = ["place", "one", "owner"]
#: A row of what they get back.
TOLD = ["block", "one", "owner"]
U = np.uint64
#: Where the key's first bits begin beside the block's number.
KEY_BITS = 40
#: Anchors are compared by so many bits more than the number of all characters has, which keeps chance matches
#: equally rare at every size.  Such a match only sends a few windows more.
SPARE_BITS = 8


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


#: Whether a byte belongs to a word: all but ASCII white space do.
IN_WORD = np.array([not bytes([b]).isspace() for b in range(256)], dtype=np.int8)
WORDS_AT_ONCE = 1 << 14
BYTE_NAMES = _mix(np.arange(1, 257, dtype=U))


class Symbols:
    """A sequence of symbols: names, sizes, first and last word that decide them; ``wall`` between documents."""

    def __init__(self, name, size, first, last, wall):
        self.name, self.size, self.first, self.last, self.wall = name, size, first, last, wall

    def compressed(self, number: int) -> Symbols:
        """The sequence after one round."""
        start = np.flatnonzero(np.concatenate([[True], self.name[1:] != self.name[:-1]]))
        count = np.diff(np.append(start, len(self.name)))
        name = self.name[start]
        name = np.where(count > 1, _mix(name + count.astype(U) * U(0x9E3779B97F4A7C15)), name)
        size, wall = np.add.reduceat(self.size, start), self.wall[start]
        # the symbols beside a run tell where it ends, so they decide it too
        first = np.where(start > 0, self.first[start - 1], -1)
        last = self.last[np.minimum(start + count, len(self.last) - 1)]

        right = (_mix(name + U(number)) & U(1)).astype(bool)
        pair = np.append(~right[:-1] & right[1:] & ~wall[:-1] & ~wall[1:], False)
        second = np.append(False, pair[:-1])
        after, before = np.append(name[1:], U(0)), np.append(first[:1], first[:-1])
        name = np.where(pair, _mix(name * U(3) + _mix(after)), name)
        size = size + np.where(pair, np.append(size[1:], 0), 0)
        first = np.where(right, before, first)
        last = np.where(right, last, np.append(last[1:], last[-1:]))
        keep = ~second
        return Symbols(name[keep], size[keep], first[keep], last[keep], wall[keep])

    def longest_inside(self, words: int, n: int) -> np.ndarray:
        """For windows of ``words`` at each of ``n`` places, the longest symbol they decide: its size above its name; 0 if none."""
        size = np.minimum(self.size, 255).astype(U)
        value = np.where(self.wall, U(0), (size << U(56)) | (self.name >> U(8)))
        start = np.cumsum(np.bincount(self.first + 1, minlength=n + 1))[:n]  # symbols decided from before the window
        ends = np.cumsum(np.bincount(self.last, minlength=n))
        end = ends[np.minimum(np.arange(n) + words - 1, len(ends) - 1)]
        best, level, width = np.zeros(n, dtype=U), value, 1
        while width <= words:  # maxima over 1, 2, 4, ... symbols; two of them cover a range
            fits = np.flatnonzero((end - start >= width) & (end - start < 2 * width))
            best[fits] = np.maximum(level[start[fits]], level[end[fits] - width])
            level = np.maximum(level, np.append(level[width:], np.zeros(min(width, len(level)), dtype=U)))
            width *= 2
        return best


def _digests(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A digest of the values from each start to each end: their weighted sum, taken from running totals."""
    step, back = U(0x5851F42D4C957F2D), U(pow(0x5851F42D4C957F2D, -1, 1 << 64))
    powers, inverse = (np.cumprod(np.append(U(1), np.full(len(values), x, dtype=U))) for x in (step, back))
    totals = np.append(U(0), np.cumsum(values * powers[:-1]))
    return _mix((totals[end] - totals[start]) * inverse[start])


class Block:
    """The documents of one block as one sequence of word digests, with a wall after each document.

    Words are found and digested in the bytes of all texts at once.  Without
    ``rounds`` the block has no anchors.
    """

    def __init__(self, docs: pa.Table, words: int, rounds: int):
        self.ids = docs["doc_id"].combine_chunks()
        texts = pc.binary_join_element_wise(docs["text"].fill_null(""), "\n", "").combine_chunks().cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[: len(texts) + 1]
        self.bytes = np.frombuffer(data, dtype=np.uint8)[: offsets[-1]]
        edges = np.flatnonzero(np.diff(IN_WORD[self.bytes], prepend=np.int8(0)))  # every text ends outside a word
        self.word_start, self.word_end = edges[::2], edges[1::2]
        self.window = words
        self.counts = np.diff(np.searchsorted(self.word_start, offsets))
        lengths = self.counts + 1
        self.ends = lengths.cumsum()
        self.places_of_words = np.arange(len(self.word_start)) + np.repeat(np.arange(len(texts)), self.counts)
        name = np.zeros(lengths.sum(), dtype=U)
        name[self.places_of_words] = self._words()
        wall = np.zeros(len(name), dtype=bool)
        wall[self.ends - 1] = True
        self.name, n = name.copy(), len(name)
        name[wall] = _mix(np.arange(len(self.ends), dtype=U) + U(1))
        order = np.array([NO_ID if x is None else x for x in self.ids.to_pylist()], dtype=np.int64)
        self.owner = np.repeat(order, lengths)
        at = np.arange(n)
        room = np.repeat(self.ends - 1, lengths) - at  # words from here to the document's end
        self.places = np.flatnonzero(room >= words)
        if not rounds:
            return
        size = np.full(n, WORD_SIZE)
        size[self.places_of_words] += np.minimum(self.word_end - self.word_start, WORD_SIZE // 2)
        symbols, anchor = Symbols(name, size, at, at, wall), np.zeros(n, dtype=U)
        for number in range(1, rounds + 1):
            symbols = symbols.compressed(number)
            anchor = np.maximum(anchor, symbols.longest_inside(words, n))
        self.anchor = anchor[self.places]
        bare = self.anchor == 0
        self.anchor[bare] = self.digest(1)[bare] >> U(8)

    def _words(self) -> np.ndarray:
        """A digest of the bytes of each word, some words at a time to save memory."""
        found = np.empty(len(self.word_start), dtype=U)
        for at in range(0, len(found), WORDS_AT_ONCE):
            start, end = (x[at : at + WORDS_AT_ONCE] for x in (self.word_start, self.word_end))
            found[at : at + WORDS_AT_ONCE] = _digests(BYTE_NAMES[self.bytes[start[0] : end[-1]]], start - start[0], end - start[0])
        return found

    def digest(self, seed: int) -> np.ndarray:
        """A digest of all words of the window at each place."""
        return _digests(_mix(self.name + U(seed)), self.places, self.places + self.window)

    def texts_of(self, stays: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """For each document the number of words that stay, and these words joined by single spaces."""
        stays = stays[self.places_of_words]
        start, end = self.word_start[stays], self.word_end[stays]
        first = np.append(0, np.cumsum(self.counts))
        kept = np.diff(np.append(0, np.cumsum(stays))[first])
        until = end + 1  # a word and the space after it
        until[np.cumsum(kept)[kept > 0] - 1] -= 1
        text = self.bytes.copy()
        text[self.word_end] = ord(" ")
        change = np.zeros(len(text) + 1, dtype=np.int8)
        change[start] += 1
        change[until] -= 1
        size = np.append(0, np.cumsum(until - start))
        offsets = size[np.append(0, np.cumsum(kept))].astype(np.int32)
        data = text[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
        return kept, pa.StringArray.from_buffers(len(kept), pa.py_buffer(offsets), pa.py_buffer(data))


def _least_owner(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest owner of each, and for every row the place of its key among them."""
    names, inverse = np.unique(keys, return_inverse=True)
    least = np.full(len(names), NO_ID)
    np.minimum.at(least, inverse, owner)
    return names, least, inverse


def _seen_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of keys that several blocks have, with the key's smallest owner."""
    for block, one, _, first, shared in _with_first_owner(batches):
        yield pa.RecordBatch.from_arrays([pa.array(x[shared]) for x in (block, one, first)], TOLD)


def _owned_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of those rows the ones with a later owner of their own: to the others it is no news."""
    for block, one, own, first, shared in _with_first_owner(batches):
        yield pa.RecordBatch.from_arrays([pa.array(x[shared & (own > first)]) for x in (block, one, first)], TOLD)


def _with_first_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Block, key, own and smallest owner, and whether several rows have the key; rows come sorted by key and owner."""
    held, told = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[n].to_numpy() for n in SENT]
        if held is not None:  # the last row so far, which may share its key with the next
            columns = [np.append(h, c) for h, c in zip(held, columns, strict=True)]
        place, one, owner = columns
        same = (one[1:] == one[:-1]) & (place[1:] >> KEY_BITS == place[:-1] >> KEY_BITS)
        head = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(one)), 0))
        first = owner[head]
        shared = np.append(False, same) | np.append(same, False)
        last, shared[0] = bool(shared[-1]), shared[0] and not told
        yield place & ((1 << KEY_BITS) - 1), one, owner, first, shared
        held, told = [place[-1:], one[-1:], first[-1:]], last


def without_repeats(docs: DataFrame, words: int = WINDOW_WORDS, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row.

    A word is removed when a window of ``words`` words that covers it also
    stands in a document with a smaller id; ``kept`` is the rest, joined by spaces.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    compared = U((1 << min(chars.bit_length() + SPARE_BITS, 56)) - 1)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chars // BLOCK_CHARS + 1))
    blocks = docs.select("doc_id", "text", block.alias("block")).groupBy("block")
    sent, told = (", ".join(f"{name} long" for name in names) for names in (SENT, TOLD))

    def exchanged(rows: DataFrame, tell):
        rows = rows.repartition("one").sortWithinPartitions("one", F.shiftright("place", KEY_BITS), "owner")
        return rows.mapInArrow(tell, told).groupBy("block")

    def rows(docs: pa.Table, one: np.ndarray, two: np.ndarray, owner: np.ndarray) -> pa.Table:
        place = two << U(KEY_BITS) | U(docs["block"][0].as_py())
        return pa.table([pa.array(x) for x in (place.view(np.int64), one.view(np.int64), owner)], SENT)

    def anchors(docs: pa.Table) -> pa.Table:
        names = np.unique(Block(docs, words, rounds).anchor & compared)
        return rows(docs, names, np.zeros_like(names), np.zeros(len(names), dtype=np.int64))

    def windows(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return rows_of_none
        here = Block(docs, words, rounds)
        shared = np.isin(here.anchor & compared, shared["one"].to_numpy().view(U))
        one, owner = here.digest(1)[shared], here.owner[here.places[shared]]
        names, least, inverse = _least_owner(one, owner)
        two = np.zeros(len(names), dtype=U)
        two[inverse] = here.digest(2)[shared] >> U(KEY_BITS)
        return rows(docs, names, two, least)

    def kept(docs: pa.Table, firsts: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return none_kept
        here = Block(docs, words, 0)
        owner = here.owner[here.places]
        names, least, inverse = _least_owner(here.digest(1), owner)
        if firsts.num_rows:
            # the key was this block's own, so its first 64 bits find it again
            np.minimum.at(least, np.searchsorted(names, firsts["one"].to_numpy().view(U)), firsts["owner"].to_numpy())
        repeated = here.places[least[inverse] < owner]
        edges = np.zeros(len(here.name) + 1, dtype=np.int64)
        edges[repeated] += 1
        edges[repeated + words] -= 1
        stays = np.cumsum(edges)[:-1] == 0
        left, texts = here.texts_of(stays)
        return pa.table([here.ids, pa.array(here.counts), pa.array(here.counts - left), texts], out.names)

    numbers = [T.StructField(name, T.LongType()) for name in ("n_words", "n_removed")]
    out = T.StructType([docs.schema["doc_id"], *numbers, T.StructField("kept", T.StringType())])
    rows_of_none = pa.table([pa.array([], pa.int64())] * len(SENT), SENT)
    none_kept = pa.table([pa.array([], to_arrow_type(f.dataType)) for f in out], out.names)
    shared = exchanged(blocks.applyInArrow(anchors, sent), _seen_elsewhere)
    firsts = exchanged(blocks.cogroup(shared).applyInArrow(windows, sent), _owned_earlier)
    return blocks.cogroup(firsts).applyInArrow(kept, out)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of what is left."""
    found = without_repeats(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
