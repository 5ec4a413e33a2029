"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of its labelled text.
A document is cut greedily into the longest phrases that occur there; the
language that needs the fewest phrases, normalised by the length of its labelled
text, wins. The parse walks many pieces of text at once through a transition
table, so Python never loops over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsearch.llm.shingles import text_slices
from postsearch.llm.worker_memory import tidy

#: Characters of labelled text learned per language, and taken from one document.
LEARN_CHARS, CHARS_PER_DOC = 40_000, 400
#: Letters with a column of their own; rarer ones match nothing.
ALPHABET = 250
#: Texts are parsed in pieces of this many characters, all pieces side by side.
PIECE = 512
UNKNOWN = "und"
RESTART = np.int32(-2**31)


def letter_codes(text: str) -> np.ndarray:
    """Code points in lower case with every run of other characters as one 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    points = np.where(_letters()[points], points, 0)
    repeated = np.zeros(len(points), dtype=bool)
    repeated[1:] = (points[1:] == 0) & (points[:-1] == 0)
    return points[~repeated]


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def suffix_automaton(codes: np.ndarray, columns: int) -> np.ndarray:
    """Transition table of all substrings of ``codes``, one row per state.

    Where a phrase cannot go on, the entry leads to where the next phrase stands
    after this character, marked with the sign bit. Column 0 pads: it keeps the
    start state and counts nothing.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes.tolist():
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in edges[state]:
            edges[state][code] = new
            state = link[state]
        if state >= 0:
            target = edges[state][code]
            if length[state] + 1 != length[target]:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and edges[state].get(code) == target:
                    edges[state][code] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    start = np.zeros(columns, dtype=np.int32)
    for code, target in edges[0].items():
        start[code] = target
    table = np.tile(start | RESTART, (len(edges), 1))
    for state, out in enumerate(edges):
        for code, target in out.items():
            table[state, code] = target
    table[:, 0] = 0
    return table


class LanguageModel:
    """Suffix automata of several languages over one alphabet."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        learned = {lang: np.concatenate([letter_codes(" " + text + " ") for text in samples[lang]])
                   for lang in self.languages}
        letters, counts = np.unique(np.concatenate([*learned.values(), np.zeros(1, np.uint32)]),
                                    return_counts=True)
        letters = letters[np.lexsort((letters, -counts))]
        letters = letters[letters > 0][:ALPHABET]
        self.columns = len(letters) + 3
        # 0 pads, 1 separates words, 2 is any letter outside the alphabet.
        column_of = np.full(0x110000, 2, dtype=np.uint8)
        column_of[0] = 1
        column_of[letters] = np.arange(3, len(letters) + 3)
        lower = np.arange(0x110000, dtype=np.uint32)
        for point in np.flatnonzero(_letters()).tolist():
            small = chr(point).lower()
            lower[point] = ord(small) if len(small) == 1 else point
        self.column_at = np.where(_letters(), column_of[lower], 1).astype(np.uint8)
        self.tables = [suffix_automaton(column_of[learned[lang]], self.columns)
                       for lang in self.languages]
        self.phrase_bits = np.array([np.log2(len(learned[lang]) + 1) for lang in self.languages])

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(phrases needed per text and language, whether the text has a letter)."""
        values = texts.to_pylist()
        sizes = np.fromiter(map(len, values), np.int64, len(values))
        points = np.frombuffer("".join(values).encode("utf-32-le", "replace"), dtype=np.uint32)
        doc = np.repeat(np.arange(len(values)), sizes)
        codes = self.column_at[points]
        has_letter = np.bincount(doc[codes > 1], minlength=len(values)) > 0
        keep = np.ones(len(codes), dtype=bool)
        keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1) | (doc[1:] != doc[:-1])
        codes, doc = codes[keep], doc[keep]
        sizes = np.bincount(doc, minlength=len(values))
        place = np.arange(len(codes)) - (np.cumsum(sizes) - sizes)[doc]
        pieces = -(-sizes // PIECE)
        piece = (np.cumsum(pieces) - pieces)[doc] + place // PIECE
        grid = np.zeros((PIECE, int(pieces.sum())), dtype=np.uint8)
        grid[place % PIECE, piece] = codes
        owner = np.repeat(np.arange(len(values)), pieces)
        needed = np.empty((len(values), len(self.languages)))
        for at, table in enumerate(self.tables):
            flat, state = table.reshape(-1), np.zeros(grid.shape[1], dtype=np.int32)
            count = np.ones(grid.shape[1], dtype=np.int32)
            for column in grid:
                state = flat.take(state * np.int32(self.columns) + column)
                count += state < 0
                state &= np.int32(0x7FFFFFFF)
            needed[:, at] = np.bincount(owner, weights=count, minlength=len(values))
        return needed, has_letter

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, score) per text. Ties go to the first language by name."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        needed, has_letter = self.phrases(texts)
        bits = needed * self.phrase_bits
        best = bits.argmin(axis=1) if len(bits) else np.zeros(0, dtype=int)
        ordered = np.sort(bits, axis=1)
        second = ordered[:, 1] if bits.shape[1] > 1 else ordered[:, 0] * np.inf
        with np.errstate(invalid="ignore"):
            score = 1 - ordered[:, 0] / np.where(second > 0, second, 1)
        names = np.array(self.languages, dtype=object)[best]
        return np.where(has_letter, names, UNKNOWN).tolist(), np.where(has_letter, score, 0.0)


def learn_languages(labelled: DataFrame, learn_chars: int = LEARN_CHARS) -> LanguageModel:
    """Fit the automata on a bounded sample of ``labelled`` (doc_id, text, lang).

    Per language, rows are drawn by a hash of ``doc_id``; ``learn_chars``
    characters are learned, at most ``CHARS_PER_DOC`` from one row. Rows without a
    language, or whose text has no letter, teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = -(-learn_chars // CHARS_PER_DOC)
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # Three times the rows needed are expected per language, however many there are.
    drawn = (usable.join(F.broadcast(counts), "lang").where(draw * F.col("n") < 3 * rows)
             .select("lang", F.substring("text", 1, CHARS_PER_DOC).alias("text"),
                     F.xxhash64("doc_id").alias("at")))
    samples: dict[str, list[str]] = {}
    for row in sorted(drawn.collect(), key=lambda r: (r["lang"], r["at"], r["text"])):
        held = samples.setdefault(row["lang"], [])
        if sum(map(len, held)) < learn_chars:
            held.append(row["text"])
    return LanguageModel(samples)


def language_of(text: Column, docs: DataFrame, model: LanguageModel) -> Column:
    """A struct (lang, score) for every text: the predicted language, or ``und``
    for a null text or one without a letter, and the share of code length saved
    against the runner-up (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    @tidy
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for part in text_slices(batch):
                found, score = shared.value.predict(part)
                names += found
                scores.append(score)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()),
                 pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())],
                names=["lang", "score"])

    return predict(text)
