"""Toxicity by a support vector machine with a subsequence string kernel.

The kernel counts three-letter subsequences that two strings share. Letters may have up to three others between or among
them, at a discount, so an insult is recognised with letters inserted or left out. Where signs or blanks stand between all
letters of a word, the text is scored a second time without them. The machine is trained on strings from labelled sentences
by the Nyström method: each string is described by its kernel with some landmarks. Since the kernel is a product of
subsequence counts, the trained machine folds into one weight for each subsequence, and every stretch of a text can be
scored. A text is as toxic as its worst stretch.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.llm.texts import encoded, fold_remainder, narrowed, pieces

LEARNED_PER_LABEL = 1500
LONGEST_LEARNED = 20_000
LANDMARKS = 256
ROUNDS = 4
STRETCH = 10
REACH = 5
DECAY = 0.7
THRESHOLD = 0.3
SYMBOLS = 32
#: Distances of a subsequence's second and third letter from its first.
GAPS = [(second, third) for third in range(2, REACH + 1) for second in range(1, third)]

#: A letter or digit, or a sign that can stand in for a letter unless it is repeated.
SINGLE = r"(?:[^\W_]|(?<![@$])[@$](?![@$]))"
#: Three or more single letters with signs or blanks between them. The first lookahead rules out most places at once.
SPACED = re.compile(rf"(?<![^\W_])(?=[\w@$][\W_]){SINGLE}(?:[\W_]{{1,3}}?{SINGLE}(?![^\W_])){{2,}}")
BETWEEN = re.compile(rf"({SINGLE})[\W_]{{1,3}}?(?={SINGLE})")


def _symbols() -> np.ndarray:
    """Letters without case; digits and signs that stand in for letters; bytes of other scripts folded; the rest 0."""
    table = np.zeros(256, np.int32)
    for letter in range(26):
        table[[ord("a") + letter, ord("A") + letter]] = letter + 1
    for sign, letter in zip("013457@$", "oieastas", strict=True):
        table[ord(sign)] = ord(letter) - ord("a") + 1
    table[0x80:0xC0] = 28 + np.arange(64) % 4
    table[0xC0:] = 27
    return table


SYMBOL = _symbols()


def subsequences(data: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each kind of gap, the subsequence that begins at each byte, as a number, and its discount."""
    codes = np.concatenate([SYMBOL[data], np.zeros(REACH, np.int32)])
    high, middle, count = codes * SYMBOLS ** 2, codes * SYMBOLS, len(data)
    for second, third in GAPS:
        yield high[:count] + middle[second:second + count] + codes[third:third + count], DECAY ** (third + 1 - 3)


_every = np.arange(SYMBOLS ** 3)
#: Subsequences that count: letters, or a word's beginning and letters.
COUNTED = (_every % SYMBOLS > 0) & (_every // SYMBOLS % SYMBOLS > 0)


def described(string: bytes, by: np.ndarray) -> np.ndarray:
    """The sum of the rows of ``by`` that stand for a string's subsequences, discounted."""
    return sum(np.float32(discount) * by[found].sum(axis=0)
               for found, discount in subsequences(np.frombuffer(string, np.uint8)))


def counts(string: bytes) -> np.ndarray:
    """Discounted counts of all subsequences of a string."""
    total = np.zeros(SYMBOLS ** 3, np.float32)
    for found, discount in subsequences(np.frombuffer(string, np.uint8)):
        np.add.at(total, found, np.float32(discount))
    return total * COUNTED


def worst_stretches(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest sum of weights over a stretch of each text, and where it begins."""
    worst, where = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    lead = STRETCH + REACH
    for piece in pieces(texts, lead=lead):
        values = np.zeros(len(piece.data) + 1)
        for found, discount in subsequences(piece.data):
            values[1:] += weights[found] * discount
        sums = np.cumsum(values)
        sums = sums[STRETCH:] - sums[:-STRETCH]
        for start, end, row, at in zip(piece.starts.tolist(), piece.ends.tolist(), piece.rows.tolist(),
                                       piece.at.tolist(), strict=True):
            some = sums[start - lead:end]
            if len(some) and some[best := int(some.argmax())] > worst[row]:
                worst[row], where[row] = some[best], max(0, at - lead + best)
    return worst, where


def closed_up(text: bytes) -> bytes:
    """A text without the signs and blanks that stand between single letters, as in "w.o.r.d"."""
    return SPACED.sub(lambda run: BETWEEN.sub(r"\1", run[0]), text.decode("utf-8", "surrogateescape")).encode(
        "utf-8", "surrogateescape")


@dataclass
class Machine:
    """A weight for each subsequence, and the line that turns the worst stretch's sum into a log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Each text's score as it stands or closed up, whichever is higher."""
        scores = self._scores(texts)
        closed = {row: other for row, text in enumerate(texts) if (other := closed_up(text)) != text}
        rows = list(closed)
        scores[rows] = np.maximum(scores[rows], self._scores(list(closed.values())))
        return scores

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst_stretches(texts, self.weights)[0] + self.offset, -30, 30)))


def _svm(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine (last one: offset) with squared hinge loss, both labels counting the same."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    sign = np.where(labels, 1.0, -1.0)
    share = np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum()))
    weights = np.zeros(rows.shape[1])
    for _ in range(20):
        wrong = sign * (rows @ weights) < 1
        some = rows[wrong] * share[wrong, None]
        new = np.linalg.solve(some.T @ rows[wrong] + penalty * np.eye(len(weights)), some.T @ sign[wrong])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _log_odds_line(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one number."""
    rows, line = np.column_stack([sums, np.ones(len(sums))]), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        slack = np.maximum(chance * (1 - chance), 1e-6)
        line += np.linalg.solve((rows * slack[:, None]).T @ rows + 1e-3 * np.eye(2),
                                rows.T @ (labels - chance) - 1e-3 * line)
    return float(line[0]), float(line[1])


def train(texts: list[bytes], toxic: np.ndarray) -> Machine:
    """Learn from whole labelled texts. Which of a toxic text's stretches are the toxic ones isn't known, so the first
    guess is its most telling words, and each round then takes the stretches that the machine finds worst."""
    if not toxic.any() or toxic.all():
        return Machine(np.zeros(SYMBOLS ** 3), 0.0, 30.0 if len(toxic) and toxic.all() else -30.0)
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for text, label in zip(texts, toxic.tolist(), strict=True):
        seen[label].update(set(re.findall(rb"[^\s\x21-\x2f\x3a-\x3f]{3,24}", text.lower())))
    shares = {word: (n / toxic.sum(), (seen[0][word] + 0.5) / (~toxic).sum()) for word, n in seen[1].items() if n >= 5}
    worth = {word: often * np.log(often / seldom) for word, (often, seldom) in shares.items() if often > 4 * seldom}
    telling = sorted(worth, key=lambda word: (-worth[word], word))[:LANDMARKS // 2]
    usual = [word for word, _ in sorted(seen[0].items(), key=lambda item: (-item[1], item[0]))[:LANDMARKS // 2]]
    telling, usual = ([b" " + word for word in words] for words in (telling, usual))
    landmarks = np.array([counts(word) for word in telling + usual])
    landmarks /= np.maximum(np.linalg.norm(landmarks, axis=1, keepdims=True), 1e-6)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-4
    whiten = vectors[:, good] / np.sqrt(values[good])
    describe = (landmarks.T @ whiten.astype(np.float32)) * COUNTED[:, None]

    rare = sorted(word for word in seen[0] if seen[0][word] == 1)
    strings = telling + usual + [b" " + word for word in rare[::max(1, len(rare) // 2000)]]
    rows = np.array([described(string, describe) for string in strings])
    labels = np.arange(len(strings)) < len(telling)
    for step in range(ROUNDS):
        solved = _svm(rows, labels)
        weights = describe @ solved[:-1]
        sums, where = worst_stretches(texts, weights)
        if step + 1 < ROUNDS:
            found = np.array([described(text[at:at + STRETCH + REACH], describe)
                              for text, at in zip(texts, where.tolist(), strict=True)])
            # A toxic text whose worst stretch looks harmless has nothing to teach.
            useful = ~toxic | (sums + solved[-1] > 0)
            rows, labels = np.concatenate([rows, found[useful]]), np.concatenate([labels, toxic[useful]])
    return Machine(weights, *_log_odds_line(sums, toxic))


def drawn(known: DataFrame) -> DataFrame:
    """The ``LEARNED_PER_LABEL`` toxic and as many clean rows with the smallest hashes of their ids.

    Every partition keeps only its own first rows, so no task gets all rows of a label.
    """
    toxic, clean = (known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_PER_LABEL)
                    for label in (1, 0))
    return toxic.unionByName(clean)


def fit(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> Machine:
    """Learn from at most ``LEARNED_PER_LABEL`` toxic and as many clean documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Documents over ``LONGEST_LEARNED`` characters are left out.
    """
    known = labels.where(F.col("toxic").isNotNull() & (fold_remainder(F.col("doc_id"), folds) != held_out)).groupBy(
        "doc_id").agg(F.max("toxic").alias("toxic"))
    texts = narrowed(docs, doc_id="doc_id", text="text").where(
        F.col("text").isNotNull() & (F.length("text") <= LONGEST_LEARNED))
    # Twice LEARNED_PER_LABEL small rows at most, so the texts needn't be shuffled.
    rows = sorted(texts.join(F.broadcast(drawn(known)), "doc_id").select("text", "toxic").collect())
    return train([row.text.encode() for row in rows], np.array([row.toxic == 1 for row in rows], bool))


def score(docs: DataFrame, machine: Machine, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every row; null and empty texts score like harmless ones."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(shared.value.scores(encoded(batch["text"])))], ["doc_id", "score"])

    rows = narrowed(docs, doc_id=doc_id, text=text)
    return rows.mapInArrow(scored, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def held_out_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Every document's ``score`` after learning outside one fold, which ``held_out`` marks; ``predicted`` is 1 from a
    score of ``THRESHOLD`` on. Documents with a null id are never learned from and count as held out."""
    mark = F.coalesce(fold_remainder(F.col("doc_id"), folds) == held_out, F.lit(True))
    return score(docs, fit(docs, labels, folds, held_out)).select(
        "doc_id", mark.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
