"""A quality classifier on word vectors from random indexing.

A word's vector sums fixed random vectors of the words around it, so words used alike
are alike, without a large matrix to factor. That takes many sightings, so a rare word
is known by the contexts of its form (lower case, capitalised, upper case, number,
signs) and by a fixed random vector of its own. A text is the mean and the spread of
its words' vectors; a two-layer network scores it, and a temperature fitted on rows
left out of training makes the score a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.shingles import chunks, mix
from staffwise.llm.storage import Workspace, ship_package

#: Labelled texts that the network and temperature are fitted on, at most: a uniform choice by hashed id.
MOST_EXAMPLES = 8000
#: Words whose vectors come from their contexts: the most frequent ones of all texts. Every other word has a
#: vector too, made from its form's contexts and, with this weight, from its own hash.
MOST_WORDS = 8192
OWN_WEIGHT = 0.2
SIZE = 48
WINDOW = 2

#: Kind of each byte: 0 white space, 1 letter, 2 digit, 3 sign.
KINDS = np.array([0 if b <= 32 else 2 if chr(b).isdigit() and b < 128 else 1 if b >= 128 or chr(b).isalpha() else 3 for b in range(256)], np.uint8)
UPPER = np.array([65 <= b <= 90 for b in range(256)])
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
FORMS = 8


def words_and_forms(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and form of each word, a run of bytes of one kind, and the words before each text's end."""
    kind = KINDS[data]
    first = np.ones(len(data), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[ends[ends < len(data)]] = True
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(ends), np.int64)
    lengths = np.diff(starts, append=len(data))
    place = (np.arange(len(data)) - np.repeat(starts, lengths)).astype(np.uint64)
    hashes = mix(np.add.reduceat(mix(_BYTES[data] + place), starts))
    capitals = np.add.reduceat(UPPER[data].astype(np.int64), starts)
    kinds = kind[starts]
    forms = np.select([kinds == 2, kinds == 3, (capitals > 1) & (2 * capitals > lengths), capitals > 0], [3, 4 + np.minimum(lengths, 3) // 2, 2, 1], 0)
    kept = kinds > 0
    return hashes[kept], forms[kept], np.searchsorted(starts[kept], ends)


def own_vectors(hashes: np.ndarray) -> np.ndarray:
    """A unit vector for each word, whose signs are bits of its hash."""
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8), axis=1)[:, :SIZE]
    return (2 * bits.astype(np.float32) - 1) / np.float32(np.sqrt(SIZE))


@dataclass
class Model:
    """Word vectors and network weights; small enough to send to every executor."""

    words: np.ndarray  # hashes of the frequent words, sorted
    vectors: np.ndarray  # of these words, then of the forms
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    layers: list[np.ndarray] | None = None
    temperature: float = 1.0
    own_weight: float = OWN_WEIGHT

    def rows(self, hashes: np.ndarray, forms: np.ndarray) -> np.ndarray:
        """The row of each word's contexts."""
        if not len(self.words):
            return forms
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words) + forms)

    def words_of(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of the different words of a text, and the share of each in it."""
        keys = np.where(rows < len(self.words), rows.astype(np.uint64), hashes)
        _, places, times = np.unique(keys, return_index=True, return_counts=True)
        vectors = self.vectors[rows[places]]
        rare = rows[places] >= len(self.words)
        vectors[rare] += self.own_weight * own_vectors(hashes[places[rare]])
        return vectors, (times / len(rows)).astype(np.float32)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Mean and spread of the word vectors of each text; zeros without words."""
        out = [np.empty((0, 2 * SIZE), np.float32)]
        for data, ends in chunks(texts):
            hashes, forms, counts = words_and_forms(data, ends)
            rows = self.rows(hashes, forms)
            pooled = np.zeros((len(ends) - 1, 2 * SIZE), np.float32)
            for k, (a, b) in enumerate(zip(counts[:-1].tolist(), counts[1:].tolist())):
                if b > a:
                    vectors, share = self.words_of(rows[a:b], hashes[a:b])
                    mean = share @ vectors
                    pooled[k] = np.concatenate([mean, np.sqrt(np.maximum(0, share @ vectors ** 2 - mean**2))])
            out.append(pooled)
        return np.concatenate(out)

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((features - self.centre) / self.scale @ first + first_bias) @ second + second_bias

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def word_vectors(texts: DataFrame) -> Model:
    """Word vectors from all of ``texts``. Spark adds up the tasks' sums word by word, so the driver gets one row per word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends in chunks(batch.column(0)):
                found, times = np.unique(words_and_forms(data, ends)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["word", "n"])

    frequent = (texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
                .filter("n >= 20").orderBy(F.desc("n"), "word").limit(MOST_WORDS).toArrow())
    words = np.sort(frequent.column("word").to_numpy().view(np.uint64))
    total = len(words) + FORMS
    signs = np.random.default_rng(5).choice([-1, 0, 0, 0, 0, 1], (total, SIZE)).astype(np.float32)
    model, columns = Model(words, signs), [f"c{k}" for k in range(SIZE)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed = np.zeros((total, SIZE))
        for batch in batches:
            for data, ends in chunks(batch.column(0)):
                hashes, forms, counts = words_and_forms(data, ends)
                rows, text = model.rows(hashes, forms), np.repeat(np.arange(len(ends) - 1), np.diff(counts))
                for gap in range(1, WINDOW + 1):
                    same = text[gap:] == text[:-gap]
                    a, b = rows[gap:][same], rows[:-gap][same]
                    pairs, times = np.unique(np.concatenate([a * total + b, b * total + a]), return_counts=True)
                    if len(pairs):
                        word, starts = np.unique(pairs // total, return_index=True)
                        summed[word] += np.add.reduceat(signs[pairs % total] * times[:, None].astype(np.float32), starts)
        seen = np.flatnonzero(summed.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *[pa.array(x) for x in summed[seen].T]], names=["row", *columns])

    added = (texts.select("text").mapInArrow(sum_contexts, ", ".join(["row int", *[f"{name} double" for name in columns]]))
             .groupBy("row").agg(*[F.sum(name).alias(name) for name in columns]).toArrow())
    vectors = np.zeros((total, SIZE))
    vectors[added.column("row").to_numpy()] = np.column_stack([added.column(name).to_numpy() for name in columns])
    model.vectors = (vectors / np.maximum(np.sqrt((vectors**2).sum(1, keepdims=True)), 1e-9)).astype(np.float32)
    return model


def fit_network(model: Model, features: np.ndarray, labels: np.ndarray, hidden: int = 24, rounds: int = 60) -> None:
    """Fit the network on four fifths of the rows and the temperature on the rest."""
    random = np.random.default_rng(3)
    order = random.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    model.centre, model.scale = features.mean(0), features.std(0) + 1e-3
    inputs, wanted = (features - model.centre) / model.scale, labels.astype(np.float64)
    layers = [random.normal(0, 1 / np.sqrt(inputs.shape[1]), (inputs.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    layers[2] = random.normal(0, 1 / np.sqrt(hidden), hidden)
    means, squares, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(rounds):
        random.shuffle(used)
        for rows in np.array_split(used, max(1, len(used) // 128)):
            x = inputs[rows]
            inner = np.tanh(x @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -30, 30))) - wanted[rows]) / max(1, len(rows))
            back = np.outer(error, layers[2]) * (1 - inner**2)
            slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            step += 1
            for k, slope in enumerate(slopes):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                layers[k] = layers[k] - 0.003 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    model.layers = layers
    if len(held):
        logits, wanted = model.logits(features[held]), wanted[held]
        heats = np.geomspace(0.25, 8, 61)
        model.temperature = float(min(heats, key=lambda heat: np.logaddexp(0, np.where(wanted == 1, -logits, logits) / heat).mean()))


def fit_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) covers.

    The word vectors come from all texts, labelled or not. For the network and the
    temperature at most ``MOST_EXAMPLES`` labelled rows are used, so the driver holds a bounded set
    of features whatever the size of either table. Rows with a null id or label are
    left out. Without examples every text scores 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES))
    examples = Workspace(spark, "quality").keep(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality"), "examples")
    model = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in model.features(batch.column(0))], pa.binary()), batch.column(1)], names=["x", "y"])

    rows = examples.select("text", F.col("quality").cast("int")).mapInArrow(pool, "x binary, y int").orderBy(F.xxhash64("x")).toArrow()
    features = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(-1, 2 * SIZE)
    if len(features):
        fit_network(model, features.astype(np.float64), rows.column("y").to_numpy())
    else:
        model.centre, model.scale = np.zeros(2 * SIZE), np.ones(2 * SIZE)
        model.layers = [np.zeros((2 * SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
    return model


def with_score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` as a column ``row`` beside ``name``, the probability that a text (null: empty) is good."""
    ship_package(docs.sparkSession)
    send = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = send.value.features(pa.array(texts, pa.string(), from_pandas=True))
        return pd.Series(send.value.scores(features.astype(np.float64)))

    return docs.select(F.struct(*[docs[f"`{column}`"] for column in docs.columns]).alias("row"), score(docs["text"]).alias(name))



def good_documents(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more. All columns stay as they are."""
    return with_score(docs, model).filter(F.col("score") >= least).select("row.*")
