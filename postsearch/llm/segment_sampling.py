"""Sample SentencePiece segmentations without replacement, and decode pieces.

Every way to cut a text into pieces of a given vocabulary is a path through a
lattice. Gumbel noise on the log-probabilities turns the k best perturbed paths
into k samples without replacement. The search is best-first (A*): the total
weight of everything that can follow a position is known exactly, so the noise of
a whole subtree is drawn at once and only the best open subtree is ever expanded.

Pieces never continue over a space that follows another character, so words have
lattices of their own. They are built once per distinct word of a batch, and all
words of a batch are walked side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from postsearch.llm.shingles import mix, text_slices
from postsearch.llm.spaced_words import spaced_words
from postsearch.llm.worker_memory import tidy

SPACE = "▁"
#: Stands between words; code points are smaller.
NO_CHARACTER = (1 << 21) - 1
#: Bytes of text whose words are walked side by side; a worker needs some hundred times that.
SLICE_BYTES = 200_000
SAMPLE = "array<struct<ids:array<int>,log_prob:double,perturbed:double,inclusion:double,restores:boolean>>"
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def uniform(keys: np.ndarray, draw: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on key and draw number alone."""
    bits = mix(keys + np.asarray(draw, dtype=np.uint64) * _GOLDEN)
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


class Vocabulary:
    """The pieces of a SentencePiece model as a trie, with a weight for each.

    A BPE model stores the rank of each piece, not a probability; the weight of a
    piece is taken as 1 / (10 + rank), as word frequencies fall with their rank.
    A character without a piece is written as its bytes.

    The deepest node that a text reaches from some position stands for every piece that
    fits there: ``first`` and ``count`` tell where ``lengths``, ``pieces`` and ``weights``
    list them. The first character is always listed, as piece -1 if it has none.
    """

    def __init__(self, model: bytes):
        self.processor = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        children: dict[tuple[int, int], int] = {}
        piece_at = [-1]
        weight = np.full(self.size + 1, -np.log(10.0 + self.size))
        for piece in range(self.size):
            if processor.is_control(piece) or processor.is_unknown(piece) or processor.is_byte(piece):
                continue
            node = 0
            for char in processor.id_to_piece(piece):
                node = children.setdefault((node, ord(char)), len(piece_at))
                if node == len(piece_at):
                    piece_at.append(-1)
            piece_at[node] = piece
            weight[piece] = -np.log(10.0 + min(-processor.get_score(piece), self.size))
        self.first_byte = processor.piece_to_id("<0x00>")
        depth, fitting = [0], [[(1, -1)]]
        for (node, _), child in children.items():
            depth.append(depth[node] + 1)
            own = [(depth[child], piece_at[child])]
            fitting.append(own if node == 0 else fitting[node] + own if piece_at[child] >= 0 else fitting[node])
        self.count = np.array([len(found) for found in fitting])
        self.first = np.cumsum(self.count) - self.count
        self.lengths, self.pieces = np.array([one for found in fitting for one in found]).T.copy()
        self.weights = weight[self.pieces]
        # Steps lie in a table at the place that their scrambled key names, or soon after it.
        keys = np.array([node << 21 | char for node, char in children])
        self.bits = len(keys).bit_length() + 2
        self.keys, self.child = np.full(1 << self.bits, -1), np.zeros(1 << self.bits, dtype=np.int64)
        left, place = np.arange(len(keys)), self.places(keys)
        while len(left):
            free = self.keys[place] < 0
            self.keys[place[free]] = keys[left[free]]
            stays = self.keys[place] == keys[left]
            self.child[place[stays]] = left[stays] + 1
            left, place = left[~stays], (place[~stays] + 1) % len(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the search for each key begins."""
        return (keys.view(np.uint64) * _GOLDEN >> np.uint64(64 - self.bits)).view(np.int64)

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which nodes have a child by their character, those children)."""
        keys = nodes << 21
        keys |= chars
        place = self.places(keys)
        found = self.keys[place]
        hit = found == keys
        other = np.flatnonzero(~hit & (found >= 0))
        while len(other):
            place[other] = (place[other] + 1) % len(self.keys)
            found = self.keys[place[other]]
            hit[other] = found == keys[other]
            other = other[~hit[other] & (found >= 0)]
        on = np.flatnonzero(hit)
        return on, self.child[place[on]]

    def plain_ids(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters without a piece (size + code point) by their byte pieces."""
        odd = ids >= self.size
        if not odd.any():
            return ids
        points = ids[odd] - self.size
        data = points.astype("<u4").tobytes().decode("utf-32-le").encode("utf-8")
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[odd] += np.searchsorted([0x80, 0x800, 0x10000], points, side="right")
        plain = np.repeat(ids, sizes)
        plain[np.repeat(odd, sizes)] = np.frombuffer(data, np.uint8).astype(ids.dtype) + self.first_byte
        return plain


class Lattices:
    """The lattices of several words, each after a space.

    Nodes are sorted by the number of characters that follow in their word, so those
    numbered below ``ends`` are the ends of words, and then by word, the longest first.
    Edges are sorted by the node they leave.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        texts = words.to_numpy(zero_copy_only=False).tolist()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        # Between two words stands a number that is no character, so no piece goes on over it.
        joined = SPACE + f"\0{SPACE}".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        points[points == ord(" ")] = ord(SPACE)
        ends = np.cumsum(sizes + 1) - 1
        points[ends] = NO_CHARACTER
        order = np.argsort(-sizes, kind="stable")
        # Words with at least so many characters, and where their nodes begin.
        held = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        level = np.concatenate([[0], np.cumsum(held)])
        self.ends = len(sizes)
        self.root = np.empty_like(sizes)
        self.root[order] = level[sizes[order]] + np.arange(len(sizes))
        left = np.repeat(np.arange(len(held)), held)[self.ends:]
        word = np.arange(self.ends, level[-1]) - level[left]
        place = ends[order[word]] - left
        deepest = np.zeros_like(place)
        live, node, at = np.arange(len(place)), deepest, place
        while len(live):
            on, node = vocabulary.step(node, points[at])
            live, at = live[on], at[on] + 1
            deepest[live] = node
        degree = vocabulary.count[deepest]
        self.first = np.concatenate([np.zeros(self.ends, dtype=np.int64), [0], np.cumsum(degree)])
        first = self.first[self.ends:-1]
        entry = np.arange(self.first[-1]) + np.repeat(vocabulary.first[deepest] - first, degree)
        self.piece, weight = vocabulary.pieces[entry], vocabulary.weights[entry]
        source = np.repeat(np.arange(len(place)), degree)
        missing = np.flatnonzero(self.piece < 0)
        self.piece[missing] = vocabulary.size + points[place[source[missing]]]
        self.target = word[source] + level[left[source] - vocabulary.lengths[entry]]
        total = np.zeros(level[-1])
        for low, high in zip(level[1:].tolist(), level[2:].tolist()):
            start, stop = self.first[low], self.first[high]
            weight[start:stop] += total[self.target[start:stop]]
            total[low:high] = np.logaddexp.reduceat(weight[start:stop], self.first[low:high] - start)
        self.log_prob = np.minimum(weight - total[self.ends:][source], 0)
        running = np.concatenate([[0], np.cumsum(np.exp(self.log_prob))])
        self.upto = running[1:] - running[first][source]
        self.upto[self.first[self.ends + 1:] - 1] = 2.0

    def walk(self, start: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path for every word at once: (edges in word order, edges per word)."""
        taken, steps = [], np.zeros(len(start), dtype=np.int64)
        active = np.flatnonzero(start >= self.ends)
        node = start[active]
        while len(active):
            draw = uniform(keys[active], len(taken) + 1)
            edge = self.first[node]
            behind = np.flatnonzero(self.upto[edge] < draw)
            while len(behind):
                edge[behind] += 1
                behind = behind[self.upto[edge[behind]] < draw[behind]]
            taken.append((active, edge))
            steps[active] += 1
            node = self.target[edge]
            going = node >= self.ends
            active, node = active[going], node[going]
        first = np.cumsum(steps) - steps
        path = np.empty(steps.sum(), dtype=np.int64)
        for step, (words, edge) in enumerate(taken):
            path[first[words] + step] = edge
        return path, steps


def truncated(location, limit, draw):
    """Gumbel noise around ``location``, given that it does not exceed ``limit``."""
    return location - np.log(np.exp(location - limit) - np.log(draw))


def sample_texts(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, samples: int) -> list[list[tuple]]:
    """Per text up to ``samples`` tuples (pieces, log-probability, perturbed
    log-probability, inclusion score), the highest perturbed value first."""
    pieces, number, counts = spaced_words(texts, "  ", r"(?<! ) | (?=[^ ]*$)(?<!  )")
    lattices = Lattices(pieces, vocabulary)
    full = np.flatnonzero(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
    first_word = np.cumsum(counts) - counts
    doc = np.repeat(np.arange(len(counts)), counts)
    word_keys = mix(keys[doc] + (np.arange(len(doc)) - first_word[doc]).astype(np.uint64), 3)
    result: list[list] = [[] for _ in counts]
    opened: list[list] = [[] for _ in counts]
    limit = -np.log(-np.log(uniform(keys, 0)))
    start = lattices.root[number]
    skip = np.zeros(len(counts), dtype=np.int64)
    prefix: list = [(np.zeros(0, np.int64), np.zeros(0, np.int64), 0.0)] * len(counts)
    for turn in range(samples):
        if not len(full):
            break
        here = np.zeros(len(counts), dtype=bool)
        here[full] = True
        live = np.flatnonzero(here[doc] & (np.arange(len(doc)) >= (first_word + skip)[doc]))
        path, steps = lattices.walk(start[live], mix(word_keys[live], 11 + turn))
        owner_word = np.repeat(live, steps)
        owner = doc[owner_word]
        edges = np.searchsorted(owner, np.arange(len(counts) + 1))
        gain = lattices.log_prob[path]
        running = np.concatenate([[0.0], np.cumsum(gain)])
        base = np.array([prefix[at][2] for at in range(len(counts))])
        before = base[owner] + running[:-1] - running[edges[owner]]
        with np.errstate(divide="ignore", over="ignore"):
            rest = before + np.log(-np.expm1(gain))
            noise = uniform(mix(keys, 23 + turn)[owner], np.arange(len(path)) - edges[owner])
            value = np.where(np.isneginf(rest), -np.inf, truncated(rest, limit[owner], noise))
        for at in full.tolist():
            low, high = edges[at], edges[at + 1]
            old_path, old_words, log_prob = prefix[at]
            whole = np.concatenate([old_path, path[low:high]])
            whole_words = np.concatenate([old_words, owner_word[low:high]])
            log_prob += running[high] - running[low]
            result[at].append([lattices.piece[whole], log_prob, limit[at]])
            # Only as many open subtrees can be needed as samples and one bound are missing.
            needed = min(samples - turn, high - low)
            best = low + np.argpartition(-value[low:high], needed - 1)[:needed] if needed else np.zeros(0, np.int64)
            for place in best.tolist():
                if value[place] > -np.inf:
                    opened[at].append((value[place], before[place], place - low + len(old_path),
                                       whole, whole_words, (path[place],)))
            opened[at].sort(key=lambda subtree: -subtree[0])
        if turn == samples - 1:
            break
        start, full = lattices.root[number].copy(), np.array([at for at in full if opened[at]], dtype=np.int64)
        for at in full.tolist():
            top, log_prob, place, whole, whole_words, used = opened[at].pop(0)
            source = np.searchsorted(lattices.first, used[0], side="right") - 1
            options = np.array([edge for edge in range(*lattices.first[source:source + 2].tolist()) if edge not in used])
            share = np.exp(lattices.log_prob[options])
            draws = uniform(np.repeat(mix(keys[at:at + 1], 37 + turn), 2), np.arange(2))
            chosen = min(int(np.searchsorted(np.cumsum(share), draws[0] * share.sum())), len(options) - 1)
            others = share.sum() - share[chosen]
            if len(options) > 1 and others > 0:
                left = truncated(log_prob + np.log(others), top, draws[1])
                opened[at].append((left, log_prob, place, whole, whole_words, (*used, options[chosen])))
                opened[at].sort(key=lambda subtree: -subtree[0])
            edge, word = options[chosen], whole_words[place]
            prefix[at] = (np.append(whole[:place], edge), np.append(whole_words[:place], word),
                          log_prob + lattices.log_prob[edge])
            start[word], skip[at], limit[at] = lattices.target[edge], word - first_word[at], top
    for at, found in enumerate(result):
        bound = opened[at][0][0] if opened[at] else -np.inf
        for one in found:
            one[0] = vocabulary.plain_ids(one[0]).astype(np.int32)
            one.append(-np.expm1(-np.exp(min(one[1] - bound, 700.0))))
        if not found:
            found.append([np.zeros(0, np.int64), 0.0, limit[at], 1.0])
    return result


@cache
def known_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default ``piece_bpe_32k.model`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sampled_segmentations(text: Column, key: Column, model: bytes, samples: int = 2, seed: int = 0) -> Column:
    """For every text, ``samples`` distinct segmentations drawn without replacement.

    Each has its piece ids, log-probability, perturbed log-probability (they come in
    falling order) and inclusion score: the chance that a draw with this bound holds
    it, by which to divide for unbiased sums. Each is decoded again: ``restores`` says
    whether that gives the text, or an empty one for null. A text with fewer segmentations gives
    all it has. Null and empty texts have the empty one. Draws depend only on
    ``seed``, ``key`` and the text, so equal rows give equal results and a repeated
    task changes nothing. As in the vocabulary, U+2581 in a text stands for a space.
    """
    @F.arrow_udf(SAMPLE)
    @tidy
    def draw(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary = known_vocabulary(model)
        for batch, row_keys in batches:
            keys = mix(row_keys.to_numpy(zero_copy_only=False).view(np.uint64), seed + 1)
            done, columns, sizes, restores = 0, ([], [], [], []), [], []
            for part in text_slices(batch, SLICE_BYTES):
                # Smaller integers, as a batch keeps all its samples until it is complete.
                drawn = sample_texts(part, keys[done:done + len(part)], vocabulary, samples)
                again = vocabulary.processor.decode([one[0].tolist() for found in drawn for one in found], num_threads=1)
                texts = np.repeat(np.array(part.to_pylist(), dtype=object), [len(found) for found in drawn])
                restores.extend(map(str.__eq__, again, texts))
                for found in drawn:
                    sizes.append(len(found))
                    for column, values in zip(columns, zip(*found)):
                        column.extend(values)
                done += len(part)
            ends = np.concatenate([[0], np.cumsum([len(ids) for ids in columns[0]])])
            ids = np.concatenate([np.zeros(0, np.int32), *columns[0]])
            rows = pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                 *[pa.array(column, pa.float64()) for column in columns[1:]], pa.array(restores, pa.bool_())],
                names=["ids", "log_prob", "perturbed", "inclusion", "restores"])
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), rows)

    return draw(text, F.xxhash64(key))


def decoded(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.array([None if x is None else processor.decode(x) for x in batch.to_pylist()], pa.string())

    return decode(ids)
