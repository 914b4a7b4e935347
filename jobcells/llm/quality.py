"""Text quality by the perplexity of an interpolated modified Kneser-Ney trigram model.

The model is trained on trusted documents, those labelled as good.  Its symbols
are the words that occur at least ``MIN_COUNT`` times in them, one symbol for a
word that repeats the one before, and one for each shape (case, ending, length)
of the remaining, unknown words.  The last two kinds stand for many words: one
such word has the symbol's probability divided by the number of different rare
words in the trusted text, so a text of made-up or repeated words is an unlikely
one.

All trusted documents train it, however many there are.  Should more words
repeat than a symbol has numbers for, two million, the rarest count by their
shape like other rare ones.

Trigram counts are sharded by their middle word.  A trigram, its context and its
last two words then lie in one shard, which works out their probabilities alone.
The model grows with the corpus, so no task holds it whole: blocks of texts send
their trigrams to the shards and get back what each shard adds to the texts'
losses.  Every task does hold a bounded outline of the model, which answers for
the commonest trigrams and tells which words of the others the shards need not
see.  Nor does a task hold the known words, only their 64-bit digests.

A document is kept when its perplexity is at most ``QUANTILE`` of those of its
language's trusted documents, held out of the training, times ``MARGIN``.  The
quantile's rank is exact to one in ``ACCURACY``.

Odd rows: a null or empty text has only its end and the perplexity of that.
A language without held-out trusted documents takes the threshold of all of
them together; without any, every document is kept.  Repeated rows give
repeated results.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.llm.common import read_documents, staged

#: Rarer words of the trusted text stand for the unknown ones.
MIN_COUNT = 2
#: The trigrams are counted in at least so many shards, with one for about so many trusted words.
LEAST_SHARDS = 64
SHARD_WORDS = 2_000_000
MILLION = 1_000_000
#: Bits of the map of trusted ids, eight megabytes.
ID_BITS = 1 << 26
ACCURACY = 10_000
QUANTILE = 0.99
MARGIN = 1.25
EDGE, REPEAT, FIRST_SHAPE, FIRST_WORD = 0, 1, 2, 38
#: Bits of a symbol; three make one key.
BITS = 21
WORD = (1 << BITS) - 1
PAIR = (1 << 2 * BITS) - 1
#: Bits of a text's number in its block.
TEXT = (1 << 32) - 1
CACHED_WORDS = 300_000
#: The outline has the probabilities of so many trigrams, and so many bits for the model's pairs, at most.
COMMON_TRIGRAMS = 1 << 18
PAIR_BITS = 1 << 29
#: Words in a block of texts, about.
BLOCK_WORDS = 1 << 18


def _shape(word: str) -> int:
    case = 2 if len(word) > 1 and word.isupper() else int(word[0].isupper())
    last = word[-1]
    ending = 0 if last.isalnum() else 1 if last in ",;:" else 2 if last in ".!?" and word[-2:-1].isalnum() else 3
    return FIRST_SHAPE + (case * 4 + ending) * 3 + (len(word) > 4) + (len(word) > 9)


def _digests(words: Collection[str]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w.encode(), 42) for w in words), np.uint64, len(words)).view(np.int64)


class Symbols(dict):
    """The symbols of the words met last: a known word has its own, another one that of its shape."""

    def __init__(self, known: np.ndarray):
        """``known`` holds the digests of the known words in the order of their symbols."""
        super().__init__()
        self._order = np.argsort(known)
        self._digests = known[self._order]

    def learn(self, words: set[str]) -> None:
        """Make sure that all of the words are here."""
        new = list(words - self.keys())
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(words)
        digests = _digests(new)
        at = np.searchsorted(self._digests, digests)
        known = at < len(self._digests)
        known[known] = self._digests[at[known]] == digests[known]
        symbols = np.zeros(len(new), dtype=np.int64)
        symbols[known] = FIRST_WORD + self._order[at[known]]
        self.update((w, symbol or _shape(w)) for w, symbol in zip(new, symbols.tolist(), strict=True))

    def trigrams(self, words: list[str]) -> np.ndarray:
        """Keys of the trigrams of a text between two edges on the left and one on the right."""
        codes = np.array([EDGE, EDGE, *map(self.__getitem__, words), EDGE], dtype=np.int64)
        alike = np.flatnonzero(codes[3:-1] == codes[2:-2]).tolist()
        codes[[i + 3 for i in alike if words[i] == words[i + 1]]] = REPEAT
        return codes[:-2] << 2 * BITS | codes[1:-1] << BITS | codes[2:]


def _blocks(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The batches in blocks of about ``BLOCK_WORDS`` words, with the trigrams of every text."""
    symbols = Symbols(known)
    for batch in batches:
        held, first, waiting = [], 0, 0
        for row, text in enumerate(batch["text"], 1):
            held.append((text.as_py() or "").split())
            waiting += len(held[-1])
            if row == batch.num_rows or waiting >= BLOCK_WORDS:
                symbols.learn(set().union(*held))
                yield batch.slice(first, row - first), [symbols.trigrams(words) for words in held]
                held, first, waiting = [], row, 0


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones, and so on, which compress better."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed."""
    return b"".join([len(columns[0]).to_bytes(8, "little"), pa.compress(b"".join(map(_planes, columns)), "zstd", asbytes=True)])


def _unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    size = 8 * int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], size * columns, "zstd", asbytes=True)
    return [_from_planes(planes[i * size : (i + 1) * size]) for i in range(columns)]


def _by_shard(places: np.ndarray, others: np.ndarray, count: int) -> Iterator[tuple[int, bytes]]:
    """For each shard its rows, sorted and packed; a place has the middle word in bits 32 to 55."""
    shard = (places >> 32 & WORD) % count
    order = np.lexsort((places, shard))
    shard, places, others = shard[order], places[order], others[order]
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield int(shard[start]), _packed(np.diff(places[start:end], prepend=0), others[start:end])


def _words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return keys >> 2 * BITS, keys >> BITS & WORD, keys & WORD


def _trigrams(first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    return first << 2 * BITS | middle << BITS | last


def _discounts(times: dict[int, int]) -> np.ndarray:
    """What counts of 0, 1, 2 and more lose; ``times`` tells how many n-grams occur once to four times."""
    n1, n2, n3, n4 = (times.get(i, 0) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    off = [max(0.1, min(i * 0.9, i - (i + 1) * y * b / a if a else 0.5)) for i, (a, b) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1)]
    return np.array([0.0, *off])


def _shares(n: np.ndarray, context: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's discounted share of its context, and the share that each context leaves over."""
    cut = off[np.minimum(n, 3)]
    totals = np.bincount(context, n)
    return (n - cut) / totals[context], np.bincount(context, cut) / totals


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in a sorted table that ends with a key beyond all others, and whether they are there."""
    at = np.searchsorted(table, keys)
    return at, table[at] == keys


class Shard:
    """The counted trigrams ``a b c`` of some middle words, sorted, their pairs ``b c`` and their contexts ``a b``."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        self.keys, self.n = keys, n
        self.pairs, self.pair, self.pair_n = np.unique(keys & PAIR, return_inverse=True, return_counts=True)
        contexts = keys >> BITS  # in order, as the keys are
        first = np.diff(contexts, prepend=-1) != 0
        self.contexts, self.context = contexts[first], first.cumsum() - 1

    def summary(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Numbers of pairs by last word, and how many pairs and trigrams have each small count."""
        last, n = np.unique(self.pairs & WORD, return_counts=True)
        yield 1, last, n
        for order, counts in ((2, self.pair_n), (3, self.n)):
            yield order, np.arange(1, 5), np.bincount(np.minimum(counts, 5), minlength=6)[1:5]

    def prepare(self, one: np.ndarray, off: dict[int, np.ndarray]) -> None:
        """Work out the probabilities of trigrams and pairs, and what ``a b`` and ``b`` leave over."""
        middles, middle = np.unique(self.pairs >> BITS, return_inverse=True)
        p, rest_one = _shares(self.pair_n, middle, off[2])
        two = p + rest_one[middle] * one[self.pairs & WORD]
        p, rest_two = _shares(self.n, self.context, off[3])
        three = p + rest_two[self.context] * two[self.pair]
        tables = ((self.keys, three), (self.pairs, two), (self.contexts, rest_two), (middles, rest_one))
        self._tables = []
        for places, (keys, numbers) in zip((3, 3, 3, 6), tables, strict=True):
            logs = np.round(np.maximum(np.log(numbers), -32), places)
            self._tables.append((np.append(keys, np.iinfo(np.int64).max), np.append(logs, 0.0)))
        self._one = np.append(np.log(one), 0.0)  # the last one is for a word left out
        self._times = self.n
        del self.keys, self.n, self.pairs, self.pair, self.pair_n, self.contexts, self.context

    def logs(self, keys: np.ndarray) -> np.ndarray:
        """The log probability of the last word of every trigram."""
        (threes, three), (twos, two), (contexts, rest_two), (middles, rest_one) = self._tables
        at, known = _found(threes, keys)
        p, new = three[at], np.flatnonzero(~known)
        keys = keys[new]
        at, known = _found(twos, keys & PAIR)
        middle, seen = _found(middles, keys >> BITS & WORD)
        lower = np.where(known, two[at], np.where(seen, rest_one[middle], 0.0) + self._one[keys & WORD])
        at, known = _found(contexts, keys >> BITS)
        p[new] = lower + np.where(known, rest_two[at], 0.0)
        return p


    def outline(self, trigrams: int, bits: int) -> tuple[bytes, bytes, bytes]:
        """Of the prepared shard: its commonest trigrams, what its middle words leave over, and a bitmap of its pairs."""
        (threes, three), (pairs, _), _, (middles, rest_one) = self._tables
        common = np.sort(np.argsort(-self._times, kind="stable")[:trigrams])
        is_set = np.zeros(bits, dtype=bool)
        is_set[_bit(pairs[:-1], bits)] = True
        numbers = [np.round(x * MILLION).astype(np.int64) for x in (three[common], rest_one[:-1])]
        pairs = pa.compress(np.packbits(is_set).tobytes(), "zstd", asbytes=True)
        return _packed(np.diff(threes[common], prepend=0), numbers[0]), _packed(np.diff(middles[:-1], prepend=0), numbers[1]), pairs


def _bit(pairs: np.ndarray, bits: int) -> np.ndarray:
    """Each pair's place in the bitmap of its first word's shard."""
    mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (mixed % np.uint64(bits)).astype(np.int64)


class Outline:
    """What every task knows of the model: a bounded part, whatever the corpus."""

    def __init__(self, shards: list[dict], one: np.ndarray, unknown: float, count: int, bits: int):
        """``shards`` has the packed outline of every shard, ``one`` the probability of every symbol."""
        keys, logs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self._one, self._rest = np.log(one), np.zeros(len(one))
        self._pairs = np.zeros((count, bits // 8), dtype=np.uint8)
        for row in shards:
            gaps, numbers = _unpacked(row["trigrams"], 2)
            keys.append(gaps.cumsum())
            logs.append(numbers)
            gaps, numbers = _unpacked(row["middles"], 2)
            self._rest[gaps.cumsum()] = numbers / MILLION
            self._pairs[row["shard"]] = np.frombuffer(pa.decompress(row["pairs"], bits // 8, "zstd", asbytes=True), np.uint8)
        keys, logs = np.concatenate(keys), np.concatenate(logs)
        order = np.argsort(keys)
        self._keys, self._logs = np.append(keys[order], np.iinfo(np.int64).max), np.append(logs[order] / MILLION, 0.0)
        self._unknown, self._count, self._bits = unknown, count, bits

    def _has(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the pairs may be in the model; those that are not there seldom pass."""
        bit = _bit(pairs, self._bits)
        return self._pairs[(pairs >> BITS) % self._count, bit >> 3] << (bit & 7) & 128 != 0

    def answer(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The trigrams' losses as far as they are known here, their kinds, and the trigrams to ask the shards for.

        The first word matters only if the model has it before the middle one,
        the last only if it has it after that.  A word that does not matter
        becomes the symbol after all others.  The kind's bits tell whether the
        first and the last word are left; a trigram with neither is answered.
        """
        first, middle, last = _words(keys)
        at, common = _found(self._keys, keys)
        before = ~common & (self._has(keys >> BITS) | (keys >> BITS == 0))  # no text has the two edges as a pair's end
        after = ~common & self._has(keys & PAIR)
        logs = np.where(common, self._logs[at], self._one[last] + np.where(before, 0.0, self._rest[middle]))
        loss = np.where(after, 0, _losses(logs, last, self._unknown))
        nothing = len(self._one)
        return loss, before * 2 + after, _trigrams(np.where(before, first, nothing), middle, np.where(after, last, nothing))


def _losses(logs: np.ndarray, last: np.ndarray, unknown: float) -> np.ndarray:
    """Losses in millionths; a symbol that stands for many words shares its probability among them."""
    return np.round((unknown * ((last >= REPEAT) & (last < FIRST_WORD)) - logs) * MILLION).astype(np.int64)


def _counted(keys: bytes, n: bytes) -> Shard:
    return Shard(_from_planes(keys).cumsum(), _from_planes(n))


def _listed(keys: np.ndarray, n: np.ndarray, count: int) -> Iterator[tuple[int, bytes]]:
    """For each shard its counted trigrams, packed."""
    first, middle, last = _words(keys)
    return _by_shard(middle << 32 | first, n << 24 | last, count)


def _merged(lists: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted trigrams of packed lists, and their counts."""
    parts = [_unpacked(x, 2) for x in lists]
    places, others = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ([x.cumsum() for x, _ in parts], [x for _, x in parts]))
    keys, at = np.unique(_trigrams(places & WORD, places >> 32, others & WORD), return_inverse=True)
    return keys, np.bincount(at, others >> 24).astype(np.int64)


class Model:
    """Losses of texts by counted trigrams, which stay in their shards."""

    def __init__(self, known: Broadcast, rare: int, shards: DataFrame, count: int):
        """``shards`` holds the counted trigrams, ``(shard, keys, n)``, as gaps between sorted keys; ``rare`` is the number of different unknown words."""
        self._known, self._shards, self._count = known, shards, count
        symbols = FIRST_WORD + len(known.value)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys, n in zip(batch["keys"], batch["n"], strict=True):
                    for order, item, found in _counted(keys.as_py(), n.as_py()).summary():
                        columns = [np.full(len(item), order), item, found]
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["order", "item", "n"])

        sums = shards.mapInArrow(summed, "order long, item long, n long").groupBy("order", "item").agg(F.sum("n").alias("n"))
        order, item, n = (x.to_numpy() for x in sums.toArrow().columns)  # a row for each symbol at most, and eight
        times = {k: dict(zip(item[order == k].tolist(), n[order == k].tolist(), strict=True)) for k in (2, 3)}
        single = np.zeros(symbols, dtype=np.int64)
        single[item[order == 1]] = n[order == 1]
        self._off = {k: _discounts(times[k]) for k in (2, 3)}
        one = np.full(symbols, 1 / symbols)
        if single.any():
            p, rest = _shares(single, np.zeros_like(single), _discounts({i: int((single == i).sum()) for i in range(1, 5)}))
            one = p + rest[0] / symbols
        context = shards.sparkSession.sparkContext
        self._one = context.broadcast(one)  # a number for each symbol
        self._unknown = np.log(max(rare, 1))
        pairs = sum(single.tolist())
        bits = min(PAIR_BITS, max(16 * pairs, 1 << 16)) // count // 8 * 8 + 8
        self._bits, self._outlines = bits, context.broadcast(self._outlined(bits))

    def _outlined(self, bits: int) -> list[dict]:
        """The packed outline of every shard, with ``bits`` for its pairs."""
        one, off, trigrams = self._one, self._off, COMMON_TRIGRAMS // self._count

        def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, keys, n in zip(*(batch[x] for x in ("shard", "keys", "n")), strict=True):
                    shard = _counted(keys.as_py(), n.as_py())
                    shard.prepare(one.value, off)
                    columns = [pa.array([number.as_py()], pa.int64()), *(pa.array([x], pa.binary()) for x in shard.outline(trigrams, bits))]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "trigrams", "middles", "pairs"])

        return self._shards.mapInArrow(outlined, "shard long, trigrams binary, middles binary, pairs binary").toArrow().to_pylist()

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """``digest, n_words, perplexity`` for every different text of ``texts (digest, text)``.

        The trigrams of a block of texts go to the shards of their middle
        words, which add up the losses of each text.  A shard's counts come
        before what is asked of it, so a task holds one shard and one batch
        at a time.  Copies of a text add their losses and their words alike,
        so the mean stays.  Losses are whole millionths, whose sum is the same
        in any order.
        """
        known, count, one, off, unknown = self._known, self._count, self._one, self._off, self._unknown
        outlines, bits = self._outlines, self._bits

        def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = TaskContext.get().partitionId() << 32
            outline = Outline(outlines.value, one.value, unknown, count, bits)
            for block, texts in _blocks(batches, known.value):
                sizes = np.array([len(x) for x in texts])
                text = np.repeat(np.arange(len(texts)), sizes)
                loss, kind, keys = outline.answer(np.concatenate(texts))
                loss = np.add.reduceat(loss, sizes.cumsum() - sizes)
                left = kind > 0
                first, middle, last = _words(keys[left])
                parts = list(_by_shard(kind[left] << 56 | middle << 32 | text[left], first << 24 | last, count))
                shards, keys = zip(*(parts or [(number % count, _packed(text[:0], text[:0]))]), strict=True)
                own = [_packed(block["digest"].to_numpy(), loss, sizes), *[None] * (len(keys) - 1)]
                columns = [pa.array(shards, pa.int64()), pa.array([number] * len(keys), pa.int64()), pa.array(own, pa.binary()), pa.array(keys, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "own", "keys"])
                number += 1

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys, n in zip(batch["keys"], batch["n"], strict=True):
                    for shard, counts in _listed(_from_planes(keys.as_py()).cumsum(), _from_planes(n.as_py()), count):
                        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([counts], pa.binary())], ["shard", "counts"])

        def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, shard = None, None
            for batch in batches:
                losses = []
                for number, keys, counts in zip(*(batch[x] for x in ("shard", "keys", "counts")), strict=True):
                    number, keys, counts = number.as_py(), keys.as_py(), counts.as_py()
                    if number != held:
                        shard = None  # before the next one is there
                        held, shard = number, Shard(*_merged([counts] if counts else []))
                        shard.prepare(one.value, off)
                    if counts is not None:
                        losses.append(None)
                        continue
                    places, others = _unpacked(keys, 2)
                    places, last = places.cumsum(), others & WORD
                    logs = shard.logs(_trigrams(others >> 24, places >> 32 & WORD, last))
                    loss = np.zeros((places & TEXT).max(initial=-1) + 1, dtype=np.int64)
                    np.add.at(loss, places & TEXT, _losses(logs, last, unknown))
                    text = np.flatnonzero(loss)
                    losses.append(_packed(np.diff(text, prepend=0), loss[text]))
                out = pa.RecordBatch.from_arrays([batch["block"], batch["own"], pa.array(losses, pa.binary())], ["block", "own", "losses"])
                yield out.filter(out["losses"].is_valid())

        def added(rows: pa.Table) -> pa.Table:
            digests, losses, sizes = next(_unpacked(x, 3) for x in rows["own"].to_pylist() if x is not None)
            losses = losses.copy()
            for row in rows["losses"]:
                text, loss = _unpacked(row.as_py(), 2)
                losses[text.cumsum()] += loss
            return pa.table([pa.array(x) for x in (digests, losses, sizes)], ["digest", "loss", "size"])

        questions = texts.mapInArrow(asked, "shard long, block long, own binary, keys binary")
        counts = self._shards.mapInArrow(packed, "shard long, counts binary")
        both = questions.unionByName(counts, allowMissingColumns=True).repartition(count, "shard")
        both = both.sortWithinPartitions("shard", F.col("counts").isNull())
        answers = both.mapInArrow(answered, "block long, own binary, losses binary")
        sums = answers.groupBy("block").applyInArrow(added, "digest long, loss long, size long")
        return sums.groupBy("digest").agg(
            (F.max("size") - 1).alias("n_words"), F.exp(F.sum("loss") / F.sum("size") / MILLION).alias("perplexity")
        )


def _trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The ``text`` of every row of ``docs`` whose id is in ``trusted``.

    A join by id would shuffle the texts.  Every task gets a bitmap of the
    trusted ids' digests instead, and writes the rows that pass it.  A join of
    ids alone then finds those that passed by chance.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    bucket, place = F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_place")
    bits = trusted.select(bucket, place).groupBy("_bucket").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    is_set = "cast(conv(hex(substring(_bits, cast(_place div 8 as int) + 1, 1)), 16, 10) as int) >> cast(_place % 8 as int) & 1 = 1"
    passed = docs.where("doc_id is not null").select("doc_id", "text", bucket, place).join(F.broadcast(bits), "_bucket")
    passed = staged(passed.where(is_set).select("doc_id", "text"), "trusted-texts", compression="zstd")
    others = staged(passed.select("doc_id").join(trusted, "doc_id", "left_anti").distinct(), "passed-by-chance")
    return passed.join(others, "doc_id", "left_anti").select("text")


def fit(docs: DataFrame, trusted: DataFrame) -> Model:
    """The model of all documents whose ids are in ``trusted``."""
    spark = docs.sparkSession
    texts = _trusted_texts(docs, trusted)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(w for text in batch["text"] for w in (text.as_py() or "").split())
            yield pa.RecordBatch.from_arrays([pa.array(_digests(counts)), pa.array(list(counts.values()), pa.int64())], ["digest", "n"])

    words = staged(texts.mapInArrow(split, "digest long, n long").groupBy("digest").agg(F.sum("n").alias("n")), "trusted-words")
    common = words.where(F.col("n") >= MIN_COUNT).orderBy(F.desc("n"), "digest").limit(WORD - FIRST_WORD)
    known = common.select("digest").toArrow()["digest"].to_numpy()
    different, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shared = spark.sparkContext.broadcast(known)
    count = max(LEAST_SHARDS, total // SHARD_WORDS)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _blocks(batches, shared.value):
            shards, keys = zip(*_listed(*np.unique(np.concatenate(texts), return_counts=True), count), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(keys, pa.binary())], ["shard", "keys"])

    def gathered(rows: pa.Table) -> pa.Table:
        keys, n = _merged(rows["keys"].to_pylist())
        columns = {"shard": [rows["shard"][0].as_py()], "keys": [_planes(np.diff(keys, prepend=0))], "n": [_planes(n)]}
        return pa.table(columns, pa.schema([("shard", pa.int64()), ("keys", pa.binary()), ("n", pa.binary())]))

    shards = texts.mapInArrow(listed, "shard long, keys binary").groupBy("shard").applyInArrow(gathered, "shard long, keys binary, n binary")
    return Model(shared, different - len(known), staged(shards, "trigrams", compression="zstd"), count)


def _digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def judged(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """``doc_id, lang, digest, n_words, perplexity, threshold, keep`` for every row of ``docs``; equal texts share the digest."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    found = fit(docs, good.where(half == 0)).perplexities(docs.select(_digest().alias("digest"), "text"))
    scores = staged(docs.select("doc_id", "lang", _digest().alias("digest")).join(found, "digest"), "perplexities")
    held_out = scores.join(good.where(half == 1), "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, ACCURACY) * margin
    rows = held_out.rollup("lang").agg(F.grouping("lang").alias("every"), limit.alias("limit")).collect()  # one for each language, one for all
    threshold = F.lit(next((r["limit"] for r in rows if r["every"]), None)).cast("double")
    for r in rows:
        if not r["every"]:
            threshold = F.when(F.col("lang").eqNullSafe(F.lit(r["lang"])), F.lit(r["limit"])).otherwise(threshold)
    keep = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scores.select("doc_id", "lang", "digest", "n_words", "perplexity", threshold.alias("threshold")).withColumn("keep", keep)


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """``doc_id, lang, n_words, perplexity, threshold, keep`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; 1 marks trusted documents.  Half
    of them train the model, the rest set the thresholds.
    """
    return judged(docs, labels, quantile, margin).drop("digest")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict for every document."""
    return classify(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, each judged by its own text, whatever its id."""
    bad = judged(docs, labels).where(~F.col("keep")).select(F.col("digest").alias("_digest"), F.col("lang").alias("_lang")).distinct()
    return docs.join(bad, (_digest() == F.col("_digest")) & F.col("lang").eqNullSafe(F.col("_lang")), "left_anti")
