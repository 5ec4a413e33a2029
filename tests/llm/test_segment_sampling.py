"""What sampling segmentations takes from a worker."""
import random
import sys
import tracemalloc

import numpy as np
import pyarrow as pa

from postsearch.llm import segment_sampling as sampling
from postsearch.llm.shingles import text_slices


def test_long_batches_need_little_memory():
    rng = random.Random(1)
    # Made-up words, nearly all of them different.
    texts = pa.array([" ".join("".join(rng.choices("abcdeinorst", k=7)) for _ in range(250)) for _ in range(500)])
    vocabulary, done = sampling.known_vocabulary(sampling.read_model()), 0
    tracemalloc.start()
    try:
        for part in text_slices(texts, sampling.SLICE_BYTES):
            sampling.sample_texts(part, np.arange(done, done + len(part), dtype=np.uint64), vocabulary, 2)
            done += len(part)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert done == 500
    assert peak < 150e6, peak


def test_words_are_cut_side_by_side():
    rng = random.Random(2)
    # Made-up words, nearly all of them different.
    text = " ".join("".join(rng.choices("abcdeinorst", k=7)) for _ in range(20_000))
    vocabulary, calls = sampling.known_vocabulary(sampling.read_model()), 0

    def count(frame, event, called):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        sampling.sample_texts(pa.array([text], pa.large_string()), np.arange(1, dtype=np.uint64), vocabulary, 2)
    finally:
        sys.setprofile(None)
    assert calls < 5000, calls


def test_lattices_hold_every_fitting_piece():
    vocabulary = sampling.known_vocabulary(sampling.read_model())
    pieces = {vocabulary.processor.id_to_piece(i): i for i in range(vocabulary.size)
              if not (vocabulary.processor.is_control(i) or vocabulary.processor.is_unknown(i) or vocabulary.processor.is_byte(i))}
    # Made up: characters of one to four bytes, some without a piece, and spaces inside a word.
    words = ["", "then", "\U0001f9ec\u0e01\0x", "international", "  a", "\u00e9t\u00e9"]
    lattices = sampling.Lattices(pa.array(words, pa.large_string()), vocabulary)
    for word, root in zip(words, lattices.root):
        whole, nodes = sampling.SPACE + word.replace(" ", sampling.SPACE), {0: root}
        for at in range(len(whole)):
            edges = range(*lattices.first[nodes[at]:nodes[at] + 2])
            fitting = [(n, pieces[whole[at:at + n]]) for n in range(1, len(whole) - at + 1) if whole[at:at + n] in pieces]
            if not fitting or fitting[0][0] > 1:
                fitting.insert(0, (1, vocabulary.size + ord(whole[at])))
            assert [lattices.piece[edge] for edge in edges] == [piece for _, piece in fitting]
            assert abs(np.exp(lattices.log_prob[edges]).sum() - 1) < 1e-9
            for edge, (n, _) in zip(edges, fitting):
                assert nodes.setdefault(at + n, lattices.target[edge]) == lattices.target[edge]
        assert nodes[len(whole)] < lattices.ends
        ids = vocabulary.plain_ids(np.array([vocabulary.size + ord(char) for char in word], dtype=np.int64))
        assert bytes((ids - vocabulary.first_byte).tolist()) == word.encode()
