"""Score documents by masked pseudo-likelihood.

Every token is hidden in turn and predicted from the tokens on both sides. The
log-probabilities of all tokens of a document, each given its neighbours, add up to
its score. A small window network predicts the token in two steps, both from its
neighbours: first its class, a group of tokens about equally frequent, then the token
among those of its class.

The network learns from every token of every text. Each task trains a copy on its own
rows, and the copies are averaged after each round. Its size depends on the vocabulary
alone, so what tasks exchange does not grow with their data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsearch.llm.worker_memory import tidy

#: Tokens on each side that a prediction sees.
SIDE = 2
#: Length of the vectors of tokens and classes.
WIDTH = 32
#: The most frequent tokens have an input vector of their own; all others share one.
INPUTS = 4096
#: The number that stands beyond both ends of a text.
EDGE = INPUTS
CLASSES = 128
#: Tokens per training step, and the step size.
STEP, RATE = 2048, 0.1
#: The largest number in a class's row; it keeps the exponentials within 32-bit range.
LIMIT = 2.0
#: Tokens after which the second step learns from all of them, and numbers it computes at once.
CHUNK, CELLS = 64 * STEP, 1 << 21
#: Tokens of several documents laid out side by side.
SLICE = 1 << 20


class WindowNetwork:
    """Predicts a token from SIDE tokens to its left and as many to its right.

    ``parameters`` holds one row per input token, then one per place in the window,
    then one per class, then one per token, the most frequent first. The vectors of the
    tokens around a gap, each scaled by its place, are summed and squashed; their product
    with a class's row raises or lowers its overall frequency, and their product with a
    token's row its share of its class. Untrained, the network predicts the overall
    frequencies.
    """

    def __init__(self, counts: np.ndarray, seed: int = 1):
        # One occurrence is set aside for all tokens together, so none is impossible.
        smooth = counts + 1 / len(counts)
        order = np.argsort(-counts, kind="stable")
        self.inputs = np.empty(len(counts), dtype=np.int64)
        self.inputs[order] = np.minimum(np.arange(len(counts)), INPUTS - 1)
        self.rank = np.empty(len(counts), dtype=np.int64)
        self.rank[order] = np.arange(len(counts))
        mass = np.cumsum(np.sqrt(counts[order]))
        steps = (mass - np.sqrt(counts[order])) * CLASSES // max(mass[-1], 1)
        self.classes = np.empty(len(counts), dtype=np.int64)
        self.classes[order] = np.unique(steps, return_inverse=True)[1]
        held = np.bincount(self.classes, weights=smooth)
        self.share = (smooth / held[self.classes])[order].astype(np.float32)
        # The tokens of a class have neighbouring ranks.
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.classes))])
        self.overall = (held / held.sum()).astype(np.float32)
        random = np.random.default_rng(seed)
        self.parameters = np.concatenate([
            random.normal(0, 0.3, (INPUTS + 1, WIDTH)), np.ones((2 * SIDE, WIDTH)),
            np.zeros((len(held) + len(counts), WIDTH))]).astype(np.float32)

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of the input vectors, the scales of the places, the class and the token vectors."""
        return np.split(self.parameters, [INPUTS + 1, INPUTS + 1 + 2 * SIDE, len(self.parameters) - len(self.rank)])

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vectors of the tokens, what the network makes of each gap); the first and last
        SIDE numbers of ``around`` are only seen, not predicted."""
        vectors, places, _, _ = self.parts()
        seen, n = vectors.take(around, axis=0), len(around) - 2 * SIDE
        summed = seen[OFFSETS[0]:OFFSETS[0] + n] * places[0]
        scaled = np.empty_like(summed)
        for at, place in zip(OFFSETS[1:], places[1:]):
            summed += np.multiply(seen[at:at + n], place, out=scaled)
        return seen, np.tanh(summed, out=summed)

    def class_weights(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(how much more than usual each class is expected in every gap, their mean). A class's
        chance is its overall frequency times its weight, divided by the mean."""
        weights = hidden @ self.parts()[2].T
        np.exp(weights, out=weights)
        return weights, weights @ self.overall

    def within_classes(self, hidden: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
        """(class, numbers of tokens, their places in it, weights of all its tokens in each gap,
        mean weights) for runs of tokens of the same class. A class of one token is left out."""
        classes, tokens = self.classes[ids], self.parts()[3]
        order = np.argsort(classes.astype(np.int16), kind="stable")
        ends = np.cumsum(np.bincount(classes, minlength=len(self.overall)))
        for number in np.flatnonzero(np.diff(self.first) > 1):
            low, high = self.first[number:number + 2]
            step = max(CELLS // (high - low), 1)
            for start in range(ends[number - 1] if number else 0, ends[number], step):
                at = order[start:min(start + step, ends[number])]
                weights = hidden[at] @ tokens[low:high].T
                np.exp(weights, out=weights)
                yield number, at, self.rank[ids[at]] - low, weights, weights @ self.share[low:high]

    def learn_tokens(self, hidden: np.ndarray, ids: np.ndarray, squares: np.ndarray) -> None:
        """One step or more for each class on telling its tokens apart. ``squares`` has a row
        per class, so a token moves as far as its share of the evidence goes."""
        for number, at, true, error, mean in self.within_classes(hidden, ids):
            low, high = self.first[number:number + 2]
            share, tokens = self.share[low:high], self.parts()[3][low:high]
            error[np.arange(len(at)), true] -= mean / share[true]
            change = (error.T @ (hidden[at] / mean[:, None])) * share[:, None]
            squares[number] += np.einsum("ij,ij->j", change, change)
            tokens -= RATE * change / np.sqrt(squares[number] + 1e-6)
            np.clip(tokens, -LIMIT, LIMIT, out=tokens)

    def learn(self, around: np.ndarray, classes: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """One step of AdaGrad on the tokens in the middle of ``around``; a class of -1 marks
        a place that holds no token. ``squares`` sums the squared gradients so far. Returns
        what the network made of each gap."""
        vectors, places, outputs, _ = self.parts()
        seen, hidden = self.hidden(around)
        n = len(classes)
        # The error of a chance is weight * overall / mean, less 1 for the true class. Both
        # factors are applied to the small products instead of to every weight.
        error, mean = self.class_weights(hidden)
        error[np.arange(n), classes] -= mean / self.overall[classes]
        scale = np.where(classes < 0, 0, 1 / mean).astype(np.float32)[:, None]
        inner = error @ (outputs * self.overall[:, None])
        inner *= scale
        inner *= 1 - hidden * hidden
        gradient, scaled = np.zeros_like(seen), np.empty_like(inner)
        for at, place in zip(OFFSETS, places):
            gradient[at:at + n] += np.multiply(inner, place, out=scaled)
        order = np.argsort(around.astype(np.uint16), kind="stable")
        tokens = around[order]
        firsts = np.flatnonzero(np.diff(tokens, prepend=-1))
        rows = np.concatenate([tokens[firsts], np.arange(INPUTS + 1, len(self.parameters) - len(self.rank))])
        change = np.concatenate([np.add.reduceat(gradient.take(order, axis=0), firsts),
                                 [np.einsum("ij,ij->j", inner, seen[at:at + n]) for at in OFFSETS],
                                 ((hidden * scale).T @ error).T * self.overall[:, None]])
        total = squares[rows] + change * change
        squares[rows] = total
        self.parameters[rows] -= RATE * change / np.sqrt(total + 1e-6)
        np.clip(outputs, -LIMIT, LIMIT, out=outputs)
        return hidden

    def log_chances(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log-probability of every token, given those around it in its text."""
        around, at = laid_out(self.inputs[ids], counts)
        found = np.empty(len(ids))
        for begin in range(0, len(ids), CHUNK):
            some = ids[begin:begin + CHUNK]
            made = np.empty((len(some), WIDTH), dtype=np.float32)
            for start in range(0, len(some), STEP):
                part = at[begin + start:begin + min(start + STEP, len(some))]
                true, first = self.classes[some[start:start + STEP]], part[0]
                hidden = self.hidden(around[first - SIDE:part[-1] + 1 + SIDE])[1]
                weights, mean = self.class_weights(hidden)
                found[begin + start:begin + start + len(part)] = (
                    weights[part - first, true] * self.overall[true] / mean[part - first])
                made[start:start + STEP] = hidden[part - first]
            shares = self.share[self.rank[some]].astype(np.float64)
            for _, places, true, weights, mean in self.within_classes(made, some):
                shares[places] *= weights[np.arange(len(places)), true] / mean
            found[begin:begin + CHUNK] *= shares
        return np.log(found)


#: Where the tokens around a gap begin, relative to SIDE tokens before it.
OFFSETS = [at for at in range(2 * SIDE + 1) if at != SIDE]


def laid_out(inputs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(all texts in a row with SIDE edges before, between and after them, place of each token)."""
    at = np.arange(len(inputs)) + SIDE * (np.repeat(np.arange(len(counts)), counts) + 1)
    around = np.full(len(inputs) + SIDE * (len(counts) + 1), EDGE, dtype=np.int64)
    around[at] = inputs
    return around, at


def token_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, ids per text) of runs of texts of about SLICE tokens. A text is packed 32-bit
    integers with an end mark, which is left out; a null has no tokens."""
    counts = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    ends, start = np.cumsum(counts), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE, side="right")))
        part = [np.frombuffer(x.as_buffer(), np.int32)[:-1] for x in texts.slice(start, stop - start) if x.is_valid]
        yield np.concatenate([np.zeros(0, np.int32), *part]), np.maximum(counts[start:stop] - 1, 0)
        start = stop


def count_tokens(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often every id below ``vocabulary`` occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids, _ in token_slices(batch.column(0)):
                total += np.bincount(ids, minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    found = (tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(vocabulary, dtype=np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


def train_network(tokens: DataFrame, vocabulary: int, rounds: int = 1) -> WindowNetwork:
    """Train a network on the column ``ids`` of all rows, ``rounds`` times.

    ``ids`` holds packed 32-bit integers below ``vocabulary`` and an end mark, as
    :func:`postsearch.llm.token_files.encoded_ids` gives them. Nulls and empty texts teach
    nothing, repeated rows count each time, other columns are ignored, and without any
    token the network finds all tokens equally likely.
    """
    network = WindowNetwork(count_tokens(tokens, vocabulary))
    for _ in range(rounds):
        shared = tokens.sparkSession.sparkContext.broadcast(network)

        @tidy
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = WindowNetwork.__new__(WindowNetwork)
            own.__dict__.update(shared.value.__dict__, parameters=shared.value.parameters.copy())
            times, tokens = np.zeros(len(own.parameters), dtype=np.int64), len(own.parameters) - vocabulary
            squares, of_classes = (np.zeros((n, WIDTH), dtype=np.float32) for n in (tokens, len(own.overall)))
            for batch in batches:
                for ids, counts in token_slices(batch.column(0)):
                    around, at = laid_out(own.inputs[ids], counts)
                    classes = np.full(len(around), -1)
                    classes[at] = own.classes[ids]
                    for begin in range(SIDE, len(around) - SIDE, CHUNK):
                        end = min(begin + CHUNK, len(around) - SIDE)
                        made = np.concatenate([
                            own.learn(around[start - SIDE:min(start + STEP, end) + SIDE], classes[start:min(start + STEP, end)], squares)
                            for start in range(begin, end, STEP)])
                        low, high = np.searchsorted(at, [begin, end])
                        own.learn_tokens(made[at[low:high] - begin], ids[low:high], of_classes)
                    times[:EDGE + 1] += np.bincount(around, minlength=EDGE + 1) * (len(ids) > 0)
                    times[EDGE + 1:tokens] += len(ids)
                    times[tokens:] += np.repeat(np.bincount(own.classes[ids], minlength=len(own.overall)), np.diff(own.first))
            rows = np.flatnonzero(times)
            yield pa.record_batch([pa.array(rows), pa.array(times[rows]), *own.parameters[rows].T],
                                  names=["row", "times", *columns])

        columns = [f"w{i}" for i in range(WIDTH)]
        schema = ", ".join(["row long, times long", *[f"{name} float" for name in columns]])
        # A copy weighs as much as it has seen of what the row stands for.
        mean = [(F.sum(F.col(name) * F.col("times")) / F.sum("times")).alias(name) for name in columns]
        found = tokens.select("ids").mapInArrow(train, schema).groupBy("row").agg(*mean).toArrow()
        network.parameters = network.parameters.copy()
        network.parameters[found["row"].to_numpy()] = np.stack([found[name].to_numpy() for name in columns], axis=1)
    return network


def scored(ids: Column, tokens: DataFrame, network: WindowNetwork) -> Column:
    """A struct (log_prob, n_tokens) for every text; 0 and 0 for a null or one without tokens.

    ``ids`` is a column of ``tokens`` as :func:`train_network` takes it. Each row is scored
    by itself, so repeated rows get equal scores, and whole texts count, however long.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<log_prob:double,n_tokens:long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sums, sizes = [np.zeros(0)], [np.zeros(0, dtype=np.int64)]
            for found, counts in token_slices(batch):
                doc = np.repeat(np.arange(len(counts)), counts)
                sums.append(np.bincount(doc, weights=shared.value.log_chances(found, counts), minlength=len(counts)))
                sizes.append(counts)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sums)), pa.array(np.concatenate(sizes))],
                                             names=["log_prob", "n_tokens"])

    return score(ids)
