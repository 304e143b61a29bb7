"""Quality of texts, by pooled word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and the vector of a word is the sum of its neighbours' random vectors
in the training texts. Words that occur in like company point the same way, and
nothing has to be factorised. Words and runs of punctuation are both tokens, so
the vectors also tell prose from tables, symbols and menus. Words that training
did not see share one vector of their own.

A document is the mean of its words' vectors, the length of that mean (short
for varied texts, long for repeated words), its share of tokens that repeat the
token before last or the last one, of capitals, and its size. A network with
one hidden layer gives the score. Its temperature is then fitted on texts kept
from training, so scores read as probabilities.

NULL and empty texts have a vector of zeros and score what the network makes of
it. Training takes at most ``TRAINING_TEXTS`` labelled texts of each class, of
at most ``TRAINING_CHARS`` characters; scoring reads every text whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.learning import labelled_sample, logistic, score_texts, train

TRAINING_TEXTS, TRAINING_CHARS = 4000, 20_000
#: Word hashes are cut to this many bits; each value has one vector.
WORD_BITS, SIZE, REACH, HIDDEN = 16, 48, 2, 32
#: Characters read and tokens pooled at a time.
PIECE, TOKENS = 1 << 20, 1 << 16

BLANK, LETTER, CAPITAL, MARK = 0, 1, 2, 3


def _kind(code: int) -> int:
    c = chr(code)
    return CAPITAL if c.isupper() else LETTER if c.isalnum() else BLANK if c.isspace() or c == "\0" else MARK


_KINDS = np.array([_kind(code) for code in range(0x3000)], dtype=np.uint8)
_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def tokens(text: str) -> tuple[np.ndarray, float]:
    """Word hashes of a text, and its share of capitals among letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = _KINDS[np.minimum(codes, 0x2FFF)]
    capitals, letters = np.count_nonzero(kinds == CAPITAL), np.count_nonzero(kinds == LETTER)
    kinds = np.where(kinds == CAPITAL, LETTER, kinds)
    starts = np.flatnonzero(np.concatenate(([True], kinds[1:] != kinds[:-1])))
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    sums = np.add.reduceat((codes + np.uint64(1)) * _FACTORS[place & 255], starts)
    words = (sums * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - WORD_BITS)
    return words[kinds[starts] != BLANK].astype(np.int32), capitals / max(capitals + letters, 1)


def _document(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The features of one text; long ones are read in pieces."""
    total, count, capitals, again = np.zeros(vectors.shape[1]), 0, 0.0, 0
    text = text or ""
    for start in range(0, len(text), PIECE):
        words, share = tokens(text[start:start + PIECE])
        for at in range(0, len(words), TOKENS):
            total += vectors[words[at:at + TOKENS]].sum(axis=0)
        again += np.count_nonzero(words[1:] == words[:-1]) + np.count_nonzero(words[2:] == words[:-2])
        capitals += share * min(PIECE, len(text) - start)
        count += len(words)
    mean = total / max(count, 1)
    return np.concatenate((mean, [np.linalg.norm(mean), again / max(count, 1), capitals / max(len(text), 1), np.log1p(count) / 10]))


def word_vectors(texts: list[str], seed: int) -> np.ndarray:
    """One vector for each word hash; the last dimension marks unseen words."""
    rng = np.random.default_rng(seed)
    index = rng.choice([-1, 0, 1], p=[0.06, 0.88, 0.06], size=(1 << WORD_BITS, SIZE)).astype(np.float32)
    vectors = np.zeros((1 << WORD_BITS, SIZE + 1), dtype=np.float32)
    for text in texts:
        words = tokens(text)[0] if text else np.zeros(0, dtype=np.int32)
        for distance in range(1, REACH + 1):
            np.add.at(vectors[:, :SIZE], words[distance:], index[words[:-distance]])
            np.add.at(vectors[:, :SIZE], words[:-distance], index[words[distance:]])
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= np.maximum(length, 1e-6)
    vectors[length[:, 0] == 0, SIZE] = 1
    return vectors


def _forward(x: np.ndarray, net: dict) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ net["w1"] + net["b1"])
    return hidden, hidden @ net["w2"] + net["b2"]


def _train_network(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, epochs: int = 60, rate: float = 3e-3) -> dict:
    """Two layers, cross-entropy with equal class weights, Adam on batches of 64."""
    net = {"w1": rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN),
           "w2": rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), "b2": np.zeros(1)}
    first = {k: np.zeros_like(v) for k, v in net.items()}
    second = {k: np.zeros_like(v) for k, v in net.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            batch = order[at:at + 64]
            hidden, out = _forward(x[batch], net)
            error = (logistic(out) - y[batch]) / len(batch)
            back = np.outer(error, net["w2"]) * (1 - hidden ** 2)
            slopes = {"w1": x[batch].T @ back + 1e-4 * net["w1"], "b1": back.sum(axis=0),
                      "w2": hidden.T @ error + 1e-4 * net["w2"], "b2": error.sum(keepdims=True)}
            step += 1
            for k, g in slopes.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                net[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return net


def _temperature(out: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output that makes its probabilities fit best."""
    choices = np.geomspace(0.25, 8, 60)
    losses = [np.mean(np.logaddexp(0, np.where(y, -1, 1) * out / t)) for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit(texts: list[str], good: np.ndarray, seed: int = 11) -> dict:
    """Learn word vectors, network and temperature from labelled texts. One
    text in five only serves the temperature."""
    good, rng = np.asarray(good, dtype=bool), np.random.default_rng(seed)
    vectors = word_vectors(texts, seed)
    x = np.stack([_document(text, vectors) for text in texts] or [np.zeros(SIZE + 5)])
    good = good if len(texts) else np.ones(1, dtype=bool)
    center, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - center) / spread
    kept = rng.random(len(x)) < 0.2
    if kept.all() or not kept.any():
        kept = np.arange(len(x)) == 0
    net = _train_network(x[~kept] if len(x) > 1 else x, good[~kept] if len(x) > 1 else good, rng)
    temperature = _temperature(_forward(x[kept], net)[1], good[kept])
    return {"vectors": vectors, "center": center, "spread": spread, "net": net, "temperature": temperature}


def score(texts: list[str | None], model: dict) -> np.ndarray:
    """Probability that each text is of good quality."""
    if not texts:
        return np.zeros(0)
    x = np.stack([_document(text, model["vectors"]) for text in texts])
    return logistic(_forward((x - model["center"]) / model["spread"], model["net"])[1] / model["temperature"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document; learns from labels (doc_id, quality)."""
    sample = labelled_sample(docs, labels, "quality", {1: TRAINING_TEXTS, 0: TRAINING_TEXTS}, TRAINING_CHARS)
    return score_texts(docs, train(sample, fit), score)
