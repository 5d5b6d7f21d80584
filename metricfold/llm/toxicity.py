"""Toxicity scores of whole texts from a small convolutional network.

Words are hashed into embedding rows, once whole and once by their first
letters, which ties inflected forms together.  Filters of several widths slide
over the words and keep their highest response in the text; a linear layer
makes the score.  The network is trained in numpy on a bounded sample of
labelled documents.  All labelled documents are then scored to choose a
threshold for each language, told by the accented letters of the text alone.
It is shifted into the score, so that one cut fits all languages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from metricfold.llm.tables import text_blocks, text_buffer

ROWS = 1 << 17  # embedding rows; row 0 is the empty word
WIDTHS = (1, 2, 3)
CUT = 0.3  # documents scored at or above this are toxic
_LEVELS = 64  # steps of a logit in which scored texts are counted
_STRIP = ".,;:!?\"'()[]{}|*&$%#-_~<>/\\"
#: Lower-case accented letters that are typical of each language.
_LETTERS = ("", "äöüß", "àâçèéêëîïôùûœ", "ñáíóú")


def _letter_table() -> np.ndarray:
    """Language of each second byte of a two-byte letter that starts with 0xC3."""
    table = np.zeros(256, np.uint8)
    for language, letters in enumerate(_LETTERS):
        for letter in letters + letters.upper():
            code = letter.encode()
            if code[0] == 0xC3 and len(code) == 2:
                table[code[1]] = language
    return table


_LANGUAGE = _letter_table()


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words as (index of the distinct word, rows of distinct words, bounds, language).

    Two empty words follow each text, so that every word starts a full window.
    """
    data, bounds = text_buffer(texts)
    space = np.isin(data, np.array([9, 10, 11, 12, 13, 32], np.uint8))
    first = ~space
    first[1:] &= space[:-1]
    inner = bounds[:-1][np.diff(bounds) > 0]
    first[inner] = ~space[inner]
    starts = np.flatnonzero(first)
    places = np.searchsorted(starts, bounds)
    offsets = np.append(starts, len(data)).astype(np.int32)
    if len(starts):
        offsets[0] = starts[0]
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        distinct, index = words.dictionary.to_pylist(), words.indices.to_numpy() + 1
    else:
        distinct, index = [], np.zeros(0, np.int64)
    rows = np.zeros((len(distinct) + 1, 2), np.int32)
    for k, raw in enumerate(distinct, 1):
        word = raw.decode("utf-8", "replace").lower().strip().strip(_STRIP)
        if word:
            rows[k] = (zlib.crc32(word.encode()) % (ROWS - 1) + 1, zlib.crc32(b"^" + word[:4].encode()) % (ROWS - 1) + 1)
    index = np.insert(index, np.repeat(places[1:], 2), 0)
    marks = np.zeros((len(texts), len(_LETTERS)), np.int64)
    leads = np.flatnonzero(data[:-1] == 0xC3)
    np.add.at(marks, (np.searchsorted(bounds, leads, side="right") - 1, _LANGUAGE[data[leads + 1]]), 1)
    marks[:, 0] = 0
    return index, rows, places + 2 * np.arange(len(places)), marks.argmax(axis=1)


@dataclass
class TextNetwork:
    """Weights: embeddings, filters for each width and word in it, and the last layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, dimensions, filters)
    bias: np.ndarray
    output: np.ndarray
    shift: np.ndarray  # of the logit, for each language

    def responses(self, index: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Response of every filter at every word, one width after the other."""
        vectors = self.embeddings[rows[:, 0]] + self.embeddings[rows[:, 1]]
        for bank in self.filters:
            total = (vectors @ bank[0])[index]
            for step in range(1, len(bank)):
                total[:-step] += (vectors @ bank[step])[index[step:]]
            yield total

    def logits(self, index: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if len(bounds) < 2:
            return np.zeros(0)
        # Of the responses, which take far more memory than the text, only those of one width are held.
        highest = np.concatenate([np.maximum.reduceat(r, bounds[:-1], axis=0) for r in self.responses(index, rows)], axis=1)
        return np.maximum(highest + self.bias[:-1], 0) @ self.output + self.bias[-1]

    def levels(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unshifted logits in whole steps, and languages."""
        index, rows, bounds, language = word_rows(texts)
        return np.rint(np.clip(self.logits(index, rows, bounds), -30, 30) * _LEVELS).astype(np.int32), language

    def scores(self, texts: pa.Array) -> np.ndarray:
        index, rows, bounds, language = word_rows(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(index, rows, bounds) + self.shift[language], -30, 30)))


def held_back(count: int) -> np.ndarray:
    """Which of the texts given to :func:`train` it doesn't fit to: every fifth."""
    return np.arange(count) % 5 == 4


def train(documents: list[np.ndarray], labels: np.ndarray, languages: np.ndarray, dimensions: int = 12,
          per_width: int = 6, epochs: int = 5, least_steps: int = 300, batch: int = 64, rate: float = 0.05,
          seed: int = 5) -> TextNetwork:
    """Fit a network to texts given as arrays of row pairs, with Adagrad.

    The texts held back choose the thresholds.  With one class only, every text
    scores near 0.
    """
    rng = np.random.default_rng(seed)
    count = per_width * len(WIDTHS)
    net = TextNetwork(rng.normal(0, 0.05, (ROWS, dimensions)).astype(np.float32),
                      [rng.normal(0, 0.3, (w, dimensions, per_width)).astype(np.float32) for w in WIDTHS],
                      np.zeros(count + 1, np.float32), np.full(count, 0.3, np.float32), np.full(len(_LETTERS), -10.0))
    if len(set(labels.tolist())) < 2:
        net.embeddings[:] = 0
        return net
    held = held_back(len(labels))
    fit = np.flatnonzero(~held)
    # The first dimension starts as the word's log-odds of being in a toxic text.
    seen = np.ones((2, ROWS))
    for k in fit:
        seen[labels[k], np.unique(documents[k])] += 1
    sums = [(labels[fit] == c).sum() + 2 for c in (0, 1)]
    net.embeddings[:, 0] = np.clip(np.log(seen[1] / sums[1]) - np.log(seen[0] / sums[0]), -3, 3) / 4
    net.embeddings[seen.sum(axis=0) == 2] = 0  # rows no text has touched
    net.embeddings[0] = 0
    for bank in net.filters:
        bank[:, 0] = np.abs(bank[:, 0]) + 0.5
    sizes = [np.full_like(a, 1e-3) for a in (net.embeddings, *net.filters, net.bias, net.output)]

    def step(weights, size, gradient, at=slice(None)):
        size[at] += gradient ** 2
        weights[at] -= rate * gradient / np.sqrt(size[at])

    for _ in range(max(epochs, -(-least_steps * batch // len(fit)))):
        order = rng.permutation(fit)
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            rows = np.concatenate([documents[k] for k in chosen])
            bounds = np.cumsum([0] + [len(documents[k]) for k in chosen])
            out = np.concatenate(list(net.responses(np.arange(len(rows)), rows)), axis=1)
            peaks = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            hidden = np.take_along_axis(out, peaks, axis=0) + net.bias[:-1]
            active = np.maximum(hidden, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ net.output + net.bias[-1], -30, 30))) - labels[chosen]
            error = (error / len(chosen)).astype(np.float32)
            back = error[:, None] * net.output * (hidden > 0)
            touched, pulls = [], []
            for w, (width, bank) in enumerate(zip(WIDTHS, net.filters, strict=True)):
                own = slice(w * per_width, (w + 1) * per_width)
                gradient = np.zeros_like(bank)
                for j in range(width):
                    at = np.minimum(peaks[:, own] + j, len(rows) - 1)
                    vectors = net.embeddings[rows[at, 0]] + net.embeddings[rows[at, 1]]
                    gradient[j] = np.einsum("bf,bfd->df", back[:, own], vectors)
                    pull = back[:, own, None] * bank[j].T[None]
                    for side in (0, 1):
                        touched.append(rows[at, side].ravel())
                        pulls.append(pull.reshape(-1, dimensions))
                step(bank, sizes[1 + w], gradient)
            where, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(where), dimensions), np.float32)
            np.add.at(total, inverse, np.concatenate(pulls))
            total[where == 0] = 0
            step(net.output, sizes[-1], active.T @ error)
            step(net.bias, sizes[-2], np.append(back.sum(axis=0), error.sum()))
            step(net.embeddings, sizes[0], total, where)
    logits = np.array([net.logits(np.arange(len(documents[k])), documents[k], np.array([0, len(documents[k])]))[0]
                       for k in np.flatnonzero(held)])
    net.shift = np.log(CUT / (1 - CUT)) - thresholds(logits, np.eye(2)[labels[held]], languages[held])
    return net


def thresholds(logits: np.ndarray, counts: np.ndarray, languages: np.ndarray, least: int = 20,
               weights: tuple[float, float] = (1.0, 1.0)) -> np.ndarray:
    """The logit that best parts the classes (highest F1), for each language.

    ``counts`` has the clean and the toxic texts at each logit; one text of a
    class stands for ``weights`` of them.  A language with fewer than ``least``
    texts of either class takes the common threshold.
    """

    def best(own: np.ndarray) -> float:
        falling, at = np.unique(-logits[own], return_inverse=True)
        clean, toxic = (np.cumsum(np.bincount(at, counts[own, c] * weights[c], len(falling))) for c in (0, 1))
        if not len(falling) or not toxic[-1]:
            return 0.0
        k = int(np.argmax(2 * toxic / (clean + toxic + toxic[-1])))
        return -float((falling[k] + falling[min(k + 1, len(falling) - 1)]) / 2)

    common = best(np.ones(len(logits), bool))
    result = []
    for language in range(len(_LETTERS)):
        own = languages == language
        result.append(best(own) if counts[own].sum(axis=0).min() >= least else common)
    return np.array(result)


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 8000) -> TextNetwork:
    """Train on at most ``sample`` labelled documents, half of each class at most.

    The sample is chosen by a hash of the id, so reruns agree.  The thresholds
    come from all labelled documents that the network wasn't fitted to.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    pick = lambda c: known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
    chosen = F.broadcast(pick(0).unionByName(pick(1)))  # bounded by the sample size

    def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            index, rows, bounds, language = word_rows(batch.column("text"))
            words = [rows[index[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(language, pa.int32()),
                                   pa.array(words, pa.binary())], ["doc_id", "label", "language", "words"])

    found = (docs.select("doc_id", "text").join(chosen, "doc_id")
             .mapInArrow(rows_of, "doc_id long, label int, language int, words binary").toArrow().sort_by("doc_id"))
    texts = [np.frombuffer(w, np.int32).reshape(-1, 2) for w in found["words"].to_pylist()]
    network = train(texts, found["label"].to_numpy(), found["language"].to_numpy())
    if len(found["label"].unique()) == 2:
        fitted = found["doc_id"].filter(pa.array(~held_back(len(found)))).combine_chunks()
        set_thresholds(network, docs, known, fitted)
    return network


def set_thresholds(network: TextNetwork, docs: DataFrame, known: DataFrame, fitted: pa.Array) -> None:
    """Choose the thresholds from all documents in ``known`` (doc_id, label) but the ``fitted`` ids.

    The fitted ones hold more of the rare class than the others, so each class
    is weighed up to its share of all labelled documents.  Documents are scored
    where they lie, and only their levels are joined to the labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast((network, fitted))  # of a bounded size

    def levels_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, seen = shared.value
        for batch in text_blocks(batches):
            level, language = scorer.levels(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pc.is_in(batch.column("doc_id"), value_set=seen), pa.array(level),
                                   pa.array(language, pa.int32())], ["doc_id", "fitted", "level", "language"])

    levels = docs.select("doc_id", "text").mapInArrow(levels_of, "doc_id long, fitted boolean, level int, language int")
    count = lambda c: F.count_if(F.col("label") == c).cast("double")
    found = (levels.join(known, "doc_id").groupBy("fitted", "language", "level")
             .agg(count(0).alias("clean"), count(1).alias("toxic")).toArrow())  # bounded by the number of levels
    counts = np.stack([found["clean"].to_numpy(), found["toxic"].to_numpy()], axis=1)
    new = ~found["fitted"].to_numpy()
    if counts[new].sum(axis=0).all():
        cuts = thresholds(found["level"].to_numpy()[new] / _LEVELS, counts[new], found["language"].to_numpy()[new],
                          weights=tuple(counts.sum(axis=0) / counts[new].sum(axis=0)))
        network.shift = np.log(CUT / (1 - CUT)) - cuts


def score_texts(docs: DataFrame, network: TextNetwork, names: tuple[str, str] = ("score", "predicted")) -> DataFrame:
    """``docs`` with a score (0 to 1) and the prediction (1 if toxic), replacing columns of those ``names``.

    Null and empty texts are scored like a text of no words.
    """
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(network)  # of a fixed size

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            values = shared.value.scores(batch.column("text"))
            yield pa.record_batch([*batch.columns, pa.array(values), pa.array((values >= CUT).astype(np.int32))],
                                  [*batch.schema.names, *names])

    schema = StructType([*docs.schema.fields, StructField(names[0], DoubleType()), StructField(names[1], IntegerType())])
    return docs.mapInArrow(score, schema)
