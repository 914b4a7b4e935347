"""A linear softmax over averaged character n-gram vectors, both trained together in numpy.

A word's vector is the mean of the vectors of its n-grams, a text's the mean of
its words'.  Words never seen in training, such as misspellings, share most
n-grams, and so most of their vector, with the words that they resemble.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

BUCKETS = 1 << 18
WIDTH = 8
SHORTEST, LONGEST = 3, 5
EPOCHS = 5
RATE = 4.0
#: What a vector loses in each text that uses it, as a share of the rate; keeps everyday n-grams near zero.
DECAY = 0.0003
#: N-grams of fewer training texts say nothing: their vectors stay zero.
MIN_TEXTS = 10
CACHED_WORDS = 500_000
#: Odd factor that spreads n-grams over the buckets.
MIX = np.uint64(0x9E3779B97F4A7C15)
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of every word, and the place of its word.  Words have their edges marked and punctuation around them left out."""
    joined = b" ".join(b"<%b>" % (w.strip(PUNCTUATION) or w) for w in words)
    codes = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.cumsum(codes == ord(" "))
    buckets, places, grams = [], [], codes
    for n in range(2, LONGEST + 1):
        grams = grams[:-1] * MIX + codes[n - 1 :]
        if n >= SHORTEST:
            inside = word[: len(grams)] == word[n - 1 :]
            inside &= codes[: len(grams)] != ord(" ")
            buckets.append((grams[inside] * MIX >> np.uint64(40)) % np.uint64(BUCKETS))
            places.append(word[: len(grams)][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(places)


def text_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text uses and the share of each in its vector; the shares add up to 1."""
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    counts = Counter(words)
    buckets, word = word_grams(list(counts))
    shares = np.fromiter(counts.values(), dtype=np.float64, count=len(counts)) / np.bincount(word) / len(words)
    sums = np.bincount(buckets, shares[word], BUCKETS)
    used = np.flatnonzero(sums)
    return used.astype(np.int32), sums[used].astype(np.float32)


class WordOdds(dict):
    """The log-odds that a word adds to a text's mean, worked out once while the word stays in memory."""

    def __init__(self, odds: np.ndarray):
        super().__init__()
        self._odds = odds

    def learn(self, words: set[bytes]) -> None:
        if len(self) + len(words) > CACHED_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        for at in range(0, len(new), 1 << 15):
            piece = new[at : at + (1 << 15)]
            buckets, word = word_grams(piece)
            self.update(zip(piece, (np.bincount(word, self._odds[buckets]) / np.bincount(word)).tolist(), strict=True))


def fit(texts: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> tuple[np.ndarray, float]:
    """The trained classifier as log-odds of label 1: a number for each bucket and one for every text.

    ``texts`` are features and labels, 0 or 1.  Steps are divided by the root of
    each vector's squared gradients so far, so rare n-grams learn as fast as
    common ones.  The classes start with two texts of label 0 and one of label 1.
    """
    draw, seen = np.random.default_rng(seed), np.zeros(BUCKETS, dtype=np.int32)
    for used, _, _ in texts:
        seen[used] += 1
    common = seen >= MIN_TEXTS
    texts = [(used[kept := common[used]], shares[kept], label) for used, shares, label in texts]
    vectors = draw.normal(0, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32) * common[:, None]
    past = np.full(BUCKETS, 1e-12, dtype=np.float32)
    top, top_past = np.zeros((2, WIDTH), dtype=np.float32), np.full((2, 1), 1e-6)
    ones = sum(label for _, _, label in texts)
    bias = np.log([len(texts) - ones + 2, ones + 1])
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in draw.permutation(len(texts)):
            used, shares, label = texts[i]
            own = vectors[used]
            mean = shares @ own
            logits = top @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = (error @ top).astype(np.float32)
            past[used] += shares * shares * (back @ back)
            vectors[used] = own * (1 - rate * DECAY) - (rate * shares / np.sqrt(past[used]))[:, None] * back
            step = np.outer(error, mean)
            top_past += (step * step).sum(axis=1, keepdims=True)
            top -= (rate * step / np.sqrt(top_past)).astype(np.float32)
            bias -= 0.01 * rate * error
    return vectors @ (top[1] - top[0]), float(bias[1] - bias[0])
