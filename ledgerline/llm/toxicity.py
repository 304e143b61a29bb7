"""Toxic texts, found by a support vector machine over a subsequence string kernel.

The kernel compares two snippets by the four-letter subsequences they share.
A subsequence may spread over ``SPAN`` places, and every place multiplies its
weight by ``DECAY``, so insults with inserted or missing letters keep much of
their likeness to the plain word. Punctuation and digits are skipped, and blanks
between single letters too, which closes up words that were spaced out.

A toxic document needs one toxic passage only, so the machine learns from
snippets: in turns it picks the most suspicious snippets of each toxic text
under the present weights, and the worst of each clean one, and learns to tell
them apart. Each also takes part with a letter inserted. Kernel values against ``landmarks`` chosen snippets give the Nyström
features for a linear machine. As the kernel is a plain sum over subsequences,
weights on landmarks fold into one weight per subsequence, and scoring a text is
a running sum over its letters. A text's margin is that of its worst snippet;
a logistic curve turns it into a probability.

Snippets have one length, so the kernel needs no length normalisation. NULL and
empty texts score like a harmless snippet. Training takes at most
``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` labelled texts, of at most
``TRAINING_CHARS`` characters; scoring reads every text whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.learning import filter_texts, fit_logistic, labelled_sample, logistic, score_texts, train

SPAN, DECAY = 6, 0.7
#: Letters of a snippet.
SNIPPET = 14
TOXIC_TEXTS, CLEAN_TEXTS, TRAINING_CHARS = 1500, 4000, 20_000
#: Symbols: 0 white space, 1-26 letters, 27-30 all other letters, 31 the end of a text, 255 skipped.
END, SKIP = 31, 255
SUBSEQUENCES = 32 ** 4
#: Characters read at a time, and how far pieces of one text overlap.
PIECE, OVERLAP = 1 << 20, 1000
#: Symbols whose subsequences are looked up at a time.
LOOKUP = 1 << 16
#: Snippets of each class that a turn learns from, beside each clean text's worst.
LEARNED = 2000

#: How far the first, second and third letter of a subsequence stand before the fourth.
STEPS = [(c, b, a) for a in range(1, SPAN) for b in range(a + 1, SPAN) for c in range(b + 1, SPAN)]


def _symbol(code: int) -> int:
    letter = chr(code).lower()
    if letter == "\0":
        return END
    if "a" <= letter[0] <= "z":
        return ord(letter[0]) - 96
    return 27 + ord(letter[0]) % 4 if letter.isalpha() else 0 if letter.isspace() else SKIP


_SYMBOLS = np.array([_symbol(code) for code in range(0x3000)], dtype=np.uint8)


def read(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts in one row, each followed by end marks, and
    where each text starts."""
    marked = [(text or "") + "\0" * SNIPPET for text in texts]
    symbols, sizes = [], []
    for text in marked:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        found = _SYMBOLS[np.minimum(codes, 0x2FFF)] if len(codes) < 4 or codes.max() < 0x3000 else np.where(
            codes < 0x3000, _SYMBOLS[np.minimum(codes, 0x2FFF)], 27 + codes % 4).astype(np.uint8)
        found = found[found != SKIP]
        found = found[np.concatenate(([True], (found[1:] != 0) | (found[:-1] != 0)))]
        blank = np.concatenate(([0, 0], found, [0, 0])) == 0
        found = found[~(blank[2:-2] & blank[:-4] & blank[4:])]
        symbols.append(found)
        sizes.append(len(symbols[-1]))
    return np.concatenate(symbols), np.cumsum([0, *sizes[:-1]])


def _subsequences(symbols: np.ndarray) -> np.ndarray:
    """Codes of the subsequences that end at each symbol from the ``SPAN``-th
    on, one row for each of ``STEPS``; for one row of symbols or a table."""
    s = symbols.astype(np.int32)
    size = s.shape[-1] - SPAN + 1
    at = lambda back: s[..., SPAN - 1 - back:SPAN - 1 - back + size]
    return np.stack([(at(a) << 15) | (at(b) << 10) | (at(c) << 5) | at(0) for a, b, c in STEPS], axis=-2)


STEP_WEIGHTS = np.array([DECAY ** first for first, _, _ in STEPS], dtype=np.float32)


def snippet_margins(symbols: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Margin of the snippet that ends at each symbol."""
    margins = np.zeros(len(symbols), dtype=np.float32)
    for start in range(0, len(symbols), LOOKUP):
        before = start - SNIPPET - SPAN
        part = symbols[max(0, before):start + LOOKUP]
        padded = np.concatenate((np.full(max(0, -before), END, dtype=np.uint8), part))
        sums = np.zeros(len(padded) - SPAN + 1)
        for codes, weight in zip(_subsequences(padded), STEP_WEIGHTS):
            sums += weight * weights[codes]
        total = np.cumsum(sums)
        size = min(LOOKUP, len(symbols) - start)
        margins[start:start + size] = total[-size:] - total[-size - SNIPPET:len(total) - SNIPPET]
    return margins


def text_margins(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Margin of each text's worst snippet. Texts are read a few at a time, and
    long ones in overlapping pieces."""
    margins = np.full(len(texts), -np.inf)
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        for start in range(0, max(len(text or ""), 1), PIECE):
            owners.append(owner)
            parts.append((text or "")[max(0, start - OVERLAP):start + PIECE])
            size += len(parts[-1])
        if size >= PIECE or owner == len(texts) - 1:
            symbols, starts = read(parts)
            np.maximum.at(margins, owners, np.maximum.reduceat(snippet_margins(symbols, weights), starts))
            owners, parts, size = [], [], 0
    return margins


def _snippets(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The snippets that end at ``ends``, each with the letters before it that
    its subsequences may start from."""
    places = ends[:, None] + np.arange(2 - SNIPPET - SPAN, 1)
    return np.where(places >= 0, symbols[np.maximum(places, 0)], END).astype(np.uint8)


def _disguised(snippets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The snippets with a random letter inserted in their last part."""
    width = snippets.shape[1]
    where = rng.integers(width - 8, width - 1, len(snippets))[:, None]
    letters = rng.integers(1, 27, len(snippets))[:, None]
    place = np.arange(width)
    shifted = np.take_along_axis(snippets, np.minimum(np.where(place < where, place + 1, place), width - 1), axis=1)
    return np.where(place == where, letters, shifted).astype(np.uint8)


def _codes(snippets: np.ndarray) -> np.ndarray:
    """Subsequence codes of each snippet, by the order of ``STEPS``."""
    return _subsequences(snippets).reshape(len(snippets), -1)


def _suspicious(margins: np.ndarray, least: float, most: int = 8) -> list[int]:
    """Ends of the worst snippet of a text and of others, apart from it, above ``least``."""
    margins, found = margins.copy(), []
    while len(found) < most and (not found or margins.max() > least):
        found.append(int(np.argmax(margins)))
        margins[max(0, found[-1] - SNIPPET):found[-1] + SNIPPET] = -np.inf
    return found


def _kernel(codes: np.ndarray, step_weights: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of snippets (rows of codes) against landmarks (columns of weights)."""
    values = np.empty((len(codes), landmarks.shape[1]), dtype=np.float32)
    for i, row in enumerate(codes):
        values[i] = step_weights @ landmarks[row]
    return values


def _inner_codes() -> np.ndarray:
    """Subsequences that don't reach over the end of a text."""
    codes = np.arange(SUBSEQUENCES)
    return np.all([(codes >> shift & 31) != END for shift in (0, 5, 10, 15)], axis=0)


def _squared_hinge(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a linear support vector machine, by Newton steps; rows are
    summed up in blocks to save memory."""
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = np.flatnonzero(y * (x @ w) < 1)
        gram, target = ridge * np.eye(x.shape[1]), np.zeros(x.shape[1])
        for at in range(0, len(inside), 1000):
            rows = inside[at:at + 1000]
            weighted = x[rows] * importance[rows, None]
            gram += weighted.T @ x[rows]
            target += weighted.T @ y[rows]
        new = np.linalg.solve(gram, target)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(texts: list[str], toxic: np.ndarray, landmarks: int = 320, turns: int = 4, seed: int = 5) -> dict:
    """Learn subsequence weights and the logistic curve from labelled texts.
    Without texts of both classes, every text gets the share of toxic labels."""
    toxic = np.asarray(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
        return {"weights": np.zeros(SUBSEQUENCES, dtype=np.float32), "slope": 0.0, "offset": float(np.log(share / (1 - share)))}
    rng = np.random.default_rng(seed)
    symbols, starts = read(texts)
    stops = np.append(starts[1:], len(symbols))
    inner = _inner_codes()

    seen, present = np.zeros((2, SUBSEQUENCES)), np.zeros(SUBSEQUENCES, dtype=bool)
    for start, stop, label in zip(starts, stops, toxic):
        present[_subsequences(symbols[start:stop])] = True
        here = np.flatnonzero(present)
        seen[int(label), here] += 1
        present[here] = False
    rate = (seen + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
    weights = np.where(inner, np.maximum(np.log(rate[1] / rate[0]), 0), 0).astype(np.float32)

    step_weights = np.repeat(STEP_WEIGHTS, SNIPPET)
    negatives = np.concatenate([rng.integers(a, b, 2) for a, b in zip(starts[~toxic], stops[~toxic])])
    for _ in range(turns):
        margins = snippet_margins(symbols, weights)
        worst_clean = np.array([a + np.argmax(margins[a:b]) for a, b in zip(starts[~toxic], stops[~toxic])])
        least = np.median(margins[worst_clean])
        positives = np.array([a + end for a, b in zip(starts[toxic], stops[toxic]) for end in _suspicious(margins[a:b], least)])
        negatives = np.unique(np.concatenate((negatives, worst_clean)))
        bad = _snippets(symbols, rng.permutation(positives)[:LEARNED])
        good = _snippets(symbols, np.union1d(worst_clean, rng.permutation(negatives)[:LEARNED]))
        bad, good = np.concatenate((bad, _disguised(bad, rng))), np.concatenate((good, _disguised(good, rng)))
        codes = _codes(np.concatenate((rng.permutation(bad)[:landmarks // 2], rng.permutation(good)[:landmarks // 2])))
        known = np.unique(codes[inner[codes]])
        row = np.zeros(SUBSEQUENCES, dtype=np.int32)
        row[known] = np.arange(1, len(known) + 1)
        table = np.zeros((len(known) + 1, len(codes)), dtype=np.float32)
        np.add.at(table, (row[codes], np.arange(len(codes))[:, None]), step_weights)
        table[0] = 0  # subsequences that no landmark has
        table /= np.maximum(np.linalg.norm(table, axis=0), 1e-6)
        values, vectors = np.linalg.eigh(table.T @ table)
        whiten = (vectors / np.sqrt(np.maximum(values, 1e-3))).astype(np.float32)

        y = np.concatenate((np.ones(len(bad)), -np.ones(len(good))))
        z = np.ones((len(y), len(codes) + 1), dtype=np.float32)  # the last column is the offset
        z[:, :-1] = _kernel(row[_codes(np.concatenate((bad, good)))], step_weights, table) @ whiten
        importance = np.where(y > 0, len(y) / (2 * len(bad)), len(y) / (2 * len(good))).astype(np.float32)
        learned = _squared_hinge(z, y, importance, ridge=1.0)
        weights = (table @ (whiten @ learned[:-1])).astype(np.float32)[row]
    margins = snippet_margins(symbols, weights)
    worst = np.array([a + np.argmax(margins[a:b]) for a, b in zip(starts, stops)])
    # Some disguised insults join in, few enough to leave clean texts alone.
    disguised = weights[_codes(_disguised(_snippets(symbols, worst[toxic][::4]), rng))] @ step_weights
    slope, offset = fit_logistic(np.concatenate((margins[worst], disguised)), np.append(toxic, np.ones(len(disguised), bool)))
    return {"weights": weights, "slope": slope, "offset": offset}


def score(texts: list[str | None], model: dict) -> np.ndarray:
    """Probability that each text is toxic."""
    return logistic(model["slope"] * text_margins(texts, model["weights"]) + model["offset"])


def learn(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit on labelled documents (labels: doc_id, toxic)."""
    return train(labelled_sample(docs, labels, "toxic", {1: TOXIC_TEXTS, 0: CLEAN_TEXTS}, TRAINING_CHARS), fit)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document."""
    return score_texts(docs, learn(docs, labels), score)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``."""
    return filter_texts(docs, learn(docs, labels), lambda texts, model: score(texts, model) < threshold)
