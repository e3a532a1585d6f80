"""A small causal self-attention language model over subword ids, trained and run in numpy.

The model predicts the class of the next id from the ids before it, and the id within its
class by how often it follows the id before:

    P(id | context) = P(class of id | context) * P(id | its class, last id)

Classes group ids that have similar neighbours. Frequencies and classes come from counts over
all training texts. The attention weights start from windows drawn evenly over all of them;
then Spark tasks learn every id of the training texts once, each task from the same start, and
their changes are averaged. The model has a fixed size.

Long texts are scored in overlapping windows: every window reads ``WINDOW`` ids and scores
only those that the window before did not, so each id is scored once and, past the start of
the text, with at least ``WINDOW - STRIDE`` ids of context.

Rules for odd rows: a null or empty text is the end id alone; repeated rows are all kept and
get equal scores; texts of any length are read whole; ids never seen in training keep a small
probability; without training texts all ids are equally likely in their class; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.packing import worker_tokenizer

WINDOW = 32
STRIDE = 24
WIDTH = 16
HIDDEN = 48
CLASSES = 64
#: Ids with an embedding of their own; the rest share one.
KNOWN_IDS = 2048
_CHUNK = 128


@dataclass(frozen=True)
class Model:
    """Weights; for every id its embedding row, class and log10 share of its row; and the log10 share of each row in its class after each other row."""

    weights: dict[str, np.ndarray]
    row: np.ndarray
    group: np.ndarray
    log_share: np.ndarray
    log_follows: np.ndarray
    end_id: int


def _exponentials(x: np.ndarray) -> np.ndarray:
    """exp(x) in place, where no value overflows."""
    return np.exp(np.minimum(x, 60, out=x), out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = _exponentials(x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


_HIDE = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``x @ matrix`` for all windows at once, which numpy would multiply one by one."""
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _forward(w: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    """Activations for windows of embedding rows; ``logits`` are the classes of the next id."""
    x = w["embed"][rows] + w["place"]
    q, k, v = (_times(x, w[name]) for name in ("query", "key", "value"))
    scores = (q * q.dtype.type(WIDTH**-0.5)) @ k.transpose(0, 2, 1)
    scores += _HIDE
    attention = _softmax(scores)
    mixed = attention @ v
    inner = _times(x, w["inner"][:WIDTH])
    inner += _times(mixed, w["inner"][WIDTH:])
    inner += w["inner_bias"]
    np.maximum(inner, 0, out=inner)
    return {"x": x, "q": q, "k": k, "v": v, "attention": attention, "mixed": mixed, "inner": inner,
            "logits": _times(inner, w["outer"]) + w["outer_bias"]}


def _gradients(w: dict[str, np.ndarray], rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy of the next classes."""
    a = _forward(w, rows)
    n = target.size
    out = _softmax(a["logits"].copy()).reshape(n, -1)
    out[np.arange(n), target.ravel()] -= 1
    out /= n

    def flat(t: np.ndarray) -> np.ndarray:
        return t.reshape(n, -1)

    g = {"outer": flat(a["inner"]).T @ out, "outer_bias": out.sum(axis=0)}
    inner = (out @ w["outer"].T) * (flat(a["inner"]) > 0)
    g["inner"] = np.concatenate([flat(a["x"]).T @ inner, flat(a["mixed"]).T @ inner])
    g["inner_bias"] = inner.sum(axis=0)
    joined = (inner @ w["inner"].T).reshape(*rows.shape, 2 * WIDTH)
    x, mixed = joined[:, :, :WIDTH].copy(), joined[:, :, WIDTH:]
    attention = mixed @ a["v"].transpose(0, 2, 1)
    scores = a["attention"] * (attention - (attention * a["attention"]).sum(axis=2, keepdims=True)) / np.sqrt(WIDTH)
    parts = {"query": scores @ a["k"], "key": scores.transpose(0, 2, 1) @ a["q"],
             "value": a["attention"].transpose(0, 2, 1) @ mixed}
    for name, part in parts.items():
        g[name] = flat(a["x"]).T @ flat(part)
        x += part @ w[name].T
    g["place"] = x.sum(axis=0)
    g["embed"] = np.zeros_like(w["embed"])
    np.add.at(g["embed"], rows.ravel(), flat(x))
    return g


def _group_ids(pairs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Class of each embedding row: k-means on how often each row stands before and after it."""
    rows = len(pairs)
    seen = pairs.sum(axis=1) + pairs.sum(axis=0)
    context = np.sqrt(np.concatenate([pairs, pairs.T], axis=1).astype(np.float32) / np.maximum(seen, 1)[:, None])
    points = context @ np.linalg.qr(context.T @ (context @ rng.standard_normal((2 * rows, 32), dtype=np.float32)))[0]
    chance = (seen + 1e-3) / (seen + 1e-3).sum()
    centres = points[rng.choice(rows, CLASSES, replace=False, p=chance)]
    for _ in range(15):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = np.average(points[nearest == c], axis=0, weights=chance[nearest == c])
    return nearest


def embedding_rows(counts: np.ndarray) -> np.ndarray:
    """Row of each id: its own for the most frequent ones, the last row for all others."""
    frequent = np.argsort(-counts, kind="stable")[:KNOWN_IDS - 1]
    row = np.full(len(counts), KNOWN_IDS - 1)
    row[frequent] = np.arange(len(frequent))
    return row


def count_pairs(ids: np.ndarray, row: np.ndarray, end_id: int) -> np.ndarray:
    """Pairs of neighbouring rows in a text with the end id before and after it, each as
    ``row before * KNOWN_IDS + row``."""
    rows = row[np.concatenate([[end_id], ids, [end_id]]).astype(np.int64)]
    return rows[:-1] * KNOWN_IDS + rows[1:]


def _follows(pairs: np.ndarray, share: np.ndarray, group: np.ndarray, trust: float = 5.0) -> np.ndarray:
    """Log10 share of each row in its class after each row before, drawn towards ``share``."""
    table = pairs.reshape(KNOWN_IDS, KNOWN_IDS).astype(np.float32)
    of_class = np.zeros((KNOWN_IDS, CLASSES), dtype=np.float32)
    for c in range(CLASSES):
        of_class[:, c] = table[:, group == c].sum(axis=1)
    table += (trust * np.maximum(share, 1e-9)).astype(np.float32)
    table /= of_class[:, group] + np.float32(trust)
    return np.log10(table, out=table)


def untrained(counts: np.ndarray, pairs: np.ndarray, end_id: int, seed: int = 0) -> Model:
    """Model with random attention weights, from the ``counts`` of all ids, and of all
    neighbouring ``pairs`` as numbered by :func:`count_pairs`."""
    rng = np.random.default_rng(seed)
    row = embedding_rows(counts)
    classes = _group_ids(pairs.reshape(KNOWN_IDS, KNOWN_IDS), rng)
    smoothed = counts + 0.5
    of_row = np.bincount(row, smoothed, KNOWN_IDS)
    share = of_row / np.maximum(np.bincount(classes, of_row, CLASSES), 1e-9)[classes]
    log_share = np.log10(smoothed / of_row[row])  # of its row; 0 for an id with a row of its own

    def start(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    w = {"embed": start(KNOWN_IDS, WIDTH) * 10, "place": start(WINDOW, WIDTH), "query": start(WIDTH, WIDTH),
         "key": start(WIDTH, WIDTH), "value": start(WIDTH, WIDTH), "inner": start(2 * WIDTH, HIDDEN),
         "inner_bias": np.zeros(HIDDEN, np.float32), "outer": start(HIDDEN, CLASSES),
         "outer_bias": np.zeros(CLASSES, np.float32)}
    return Model(w, row, classes[row], log_share, _follows(pairs, share, classes), end_id)


def descend(model: Model, batches: Iterable[tuple[np.ndarray, float]]) -> Model:
    """``model`` after one step for each batch of windows (``WINDOW + 1`` ids each) and its rate."""
    w = dict(model.weights)
    moment, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step, (windows, rate) in enumerate(batches, 1):
        for name, g in _gradients(w, model.row[windows[:, :-1]], model.group[windows[:, 1:]]).items():
            moment[name] = 0.9 * moment[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g * g
            change = moment[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            w[name] = (w[name] - rate * change).astype(np.float32)
    return replace(model, weights=w)


def train(model: Model, windows: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.02,
          seed: int = 0) -> Model:
    """``model`` trained from its random start on ``windows``, drawn over and over again."""
    rng = np.random.default_rng(seed)
    return descend(model, ((windows[rng.integers(0, len(windows), batch)], rate * (1 - 0.9 * step / steps))
                           for step in range(1, steps + 1) if len(windows)))


def draw_windows(texts: Iterable[np.ndarray], end_id: int, ids_per_window: float) -> np.ndarray:
    """Windows of ``WINDOW + 1`` ids from random places of ``texts``, read one after another with
    the end id between them: one for every ``ids_per_window`` ids on average.

    The places depend on the texts alone, so a repeated task draws the same windows.
    """
    stream = np.concatenate([[end_id], *(np.append(t, end_id) for t in texts)]).astype(np.int64)
    stream = np.append(stream, np.full(max(0, WINDOW + 1 - len(stream)), end_id))
    rng = np.random.default_rng(crc32(stream.tobytes()))
    starts = rng.integers(0, len(stream) - WINDOW, rng.poisson(len(stream) / ids_per_window))
    return stream[starts[:, None] + np.arange(WINDOW + 1)]


def all_windows(texts: Iterable[np.ndarray], end_id: int) -> np.ndarray:
    """Windows of ``WINDOW + 1`` ids in which every id of ``texts``, with the end id after each text,
    follows others once; only the last window may repeat some of the window before it."""
    stream = np.concatenate([[end_id], *(np.append(t, end_id) for t in texts)]).astype(np.int64)
    stream = np.append(np.full(max(0, WINDOW + 1 - len(stream)), end_id), stream)
    last = len(stream) - 1 - WINDOW
    return stream[np.append(np.arange(0, last, WINDOW), last)[:, None] + np.arange(WINDOW + 1)]


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start of every window over texts of these lengths."""
    each = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), each)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE


def log10_probabilities(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text with its end id, all windows of all texts in batches."""
    lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    # Every text is read from the end id before it; its own end id is the last to be scored.
    stream = np.concatenate([[model.end_id], *(np.append(t, model.end_id) for t in texts),
                             np.full(WINDOW, model.end_id)]).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    rows, groups, shares = model.row[stream], model.group[stream], model.log_share[stream]
    total = np.zeros(len(texts))
    text, start = _windows(lengths)
    place = np.arange(WINDOW)
    for chunk in _chunks(len(text)):
        t, s = text[chunk], start[chunk]
        at = (first[t] + s)[:, None] + place
        # Scored here: inside the text, and not in the window before.
        new = (s[:, None] + place < lengths[t][:, None]) & ((s[:, None] == 0) | (place >= WINDOW - STRIDE))
        a = _forward(model.weights, rows[at])
        following = at[new] + 1
        chosen = np.minimum(a["logits"][(*np.nonzero(new), groups[following])], 60)
        scores = (chosen - np.log(_exponentials(a["logits"]).sum(axis=2)[new])) / np.log(10)
        scores += shares[following] + model.log_follows[rows[at[new]], rows[following]]
        total += np.bincount(np.broadcast_to(t[:, None], new.shape)[new], scores, len(texts))
    return total


def _chunks(n: int) -> Iterator[slice]:
    return (slice(i, i + _CHUNK) for i in range(0, n, _CHUNK))


def encode(documents: DataFrame, key: str, trains: str, tokenizer_path: str) -> DataFrame:
    """``doc``, ``text_hash``, ``trains`` and ``ids`` (16-bit numbers) of every text."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = worker_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                yield part[["doc", "text_hash", "trains"]].assign(ids=[
                    np.frombuffer(ids, "<u4").astype("<u2").tobytes() for ids in tokenizer.ids(part["text"].tolist())])

    return (documents.select(F.col(key).cast("long").alias("doc"), F.xxhash64("text").alias("text_hash"),
                             F.col(trains).alias("trains"), "text")
            .mapInPandas(read, "doc long, text_hash long, trains boolean, ids binary"))


def _sum_counts(texts: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``count(ids)``, numbers below ``size``, over all texts."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            found = [count(np.frombuffer(ids, "<u2")) for ids in batch["ids"]]
            if found:
                total += np.bincount(np.concatenate(found), minlength=size)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"item": seen, "n": total[seen]})

    rows = texts.select("ids").mapInPandas(add, "item long, n long").groupBy("item").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, dtype=np.int64)
    total[rows["item"].to_numpy()] = rows["n"].to_numpy()
    return total


def _texts(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(ids, "<u2") for ids in batch["ids"]]


def train_everywhere(texts: DataFrame, model: Model, batch: int = 64, rate: float = 0.001) -> Model:
    """``model`` after one pass over every id of all ``texts``: every task trains on its own part from
    the same start, and the changes are averaged by the number of windows behind them."""
    names = list(model.weights)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([weights[name].ravel() for name in names]).astype(np.float64)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, seen = shared.value, 0

        def drawn() -> Iterator[tuple[np.ndarray, float]]:
            nonlocal seen
            for part in batches:
                for first in range(0, len(part), 256):
                    windows = all_windows(_texts(part.iloc[first:first + 256]), start.end_id)
                    for at in range(0, len(windows), batch):
                        seen += len(windows[at:at + batch])
                        yield windows[at:at + batch], rate

        change = flat(descend(start, drawn()).weights) - flat(start.weights)
        moved = np.flatnonzero(change)
        yield pd.DataFrame({"place": np.append(moved, -1), "change": np.append(change[moved] * seen, seen)})

    rows = (texts.select("ids").mapInPandas(learn, "place long, change double")
            .groupBy("place").agg(F.sum("change").alias("change")).toArrow())
    place, change = rows["place"].to_numpy(), rows["change"].to_numpy()
    weights = flat(model.weights)
    weights[place[place >= 0]] += change[place >= 0] / max(change[place < 0].sum(), 1)
    cuts = np.cumsum([model.weights[name].size for name in names])[:-1]
    return replace(model, weights={name: part.reshape(model.weights[name].shape).astype(np.float32)
                                   for name, part in zip(names, np.split(weights, cuts))})


def fit(encoded: DataFrame, ids: int, end_id: int, first_windows: int = 50_000) -> Model:
    """Model from all training texts of ``encoded``, a table written by :func:`encode`.

    ``ids`` is the number of ids. About ``first_windows`` windows from all over the texts give
    the weights that the pass over the texts starts from.
    """
    training = encoded.where("trains")
    counts = _sum_counts(training, lambda text: np.append(text, end_id).astype(np.int64), ids)
    row = embedding_rows(counts)
    pairs = _sum_counts(training, lambda text: count_pairs(text, row, end_id), KNOWN_IDS**2)
    ids_per_window = max(int(counts.sum()), 1) / first_windows

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"ids": [w.astype("<u2").tobytes() for w in draw_windows(_texts(batch), end_id, ids_per_window)]})

    drawn = training.select("ids").mapInPandas(draw, "ids binary").toArrow()["ids"].to_pylist()
    # In an order of their own, whatever order the tasks end in.
    windows = np.frombuffer(b"".join(sorted(drawn)), "<u2").reshape(-1, WINDOW + 1)
    return train_everywhere(training, train(untrained(counts, pairs, end_id), windows))


def score(encoded: DataFrame, model: Model) -> DataFrame:
    """``doc``, ``text_hash`` and ``score``, the log10 probability of each text of ``encoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.iloc[at:at + 128]
                yield part[["doc", "text_hash"]].assign(score=log10_probabilities(shared.value, _texts(part)))

    return (encoded.select("doc", "text_hash", "ids")
            .mapInPandas(read, "doc long, text_hash long, score double"))
