"""Aligned tokens against a plain byte-by-byte restatement, on small invented texts."""
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from postsearch.llm.token_alignment import (
    aligned_tokens, byte_characters, group_numbers, link_counts, overlaps, shared_groups)

TEXTS = ["The cat sat on the mat.", "the mat", "", None, "the mat", "a <|endoftext|> b <s> <0x41> <unk>", "  two  spaces\n\n end ",
         "日本語 𓀀 é ê", "a ▁ b", "\x00\x7f tab\t", "wordless " * 3000, "x" * 30_000, "ß" * 501, " lead", "."]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(text, paths):
    """[(id, bytes)] of both tokenizers, or nothing if the bytes differ."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    shown = byte_characters()
    found = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(shown[c] for c in token)) for i, token in zip(found.ids, found.tokens)]
    right = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        right.append((i, bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    same = b"".join(x for _, x in left) == whole == b"".join(x for _, x in right)
    return (left, right) if same else ([], [])


def plain_alignment(texts, paths):
    rows, docs = [], Counter()
    for text in texts:
        left, right = plain_tokens(text, paths) if text else ([], [])
        owners = [[at for at, (_, spelled) in enumerate(side) for _ in spelled] for side in (left, right)]
        links = sorted(set(zip(*owners)))
        pairs = [(left[i][0], right[j][0]) for i, j in links]
        groups, open_a, open_b = [], [], []
        for byte, (i, j) in enumerate(zip(*owners)):
            last = byte + 1 == len(owners[0])
            ends_a, ends_b = last or owners[0][byte + 1] != i, last or owners[1][byte + 1] != j
            open_a += [left[i][0]] * ends_a
            open_b += [right[j][0]] * ends_b
            if ends_a and ends_b:
                groups.append((open_a, open_b))
                open_a, open_b = [], []
        docs.update(set(pairs))
        rows.append((len(left), len(right), groups, pairs))
    best = defaultdict(int)
    for (a, _), count in docs.items():
        best[a] = max(best[a], count)
    return [(n_a, n_b, len(groups), len(pairs), sum(len(a) * len(b) for a, b in groups),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
             sum(docs[p] == best[p[0]] for p in pairs), sum(docs[p] for p in pairs)) for n_a, n_b, groups, pairs in rows]


@pytest.mark.parametrize("slice_bytes", [10, 4_000_000])
def test_alignment(spark, tmp_path, paths, slice_bytes):
    rows = [(i, text, 7, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slice int, links string").repartition(3)
    aligned_tokens(docs, *paths, slice_bytes=slice_bytes).write.parquet(str(tmp_path / "t"))
    found = link_counts(spark.read.parquet(str(tmp_path / "t"))).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == list(range(len(TEXTS)))
    assert [tuple(r)[1:] for r in found] == plain_alignment(TEXTS, paths)


def test_empty_table(spark, tmp_path, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned_tokens(docs, *paths).write.parquet(str(tmp_path / "t"))
    assert link_counts(spark.read.parquet(str(tmp_path / "t"))).count() == 0


def test_products_match_dense_matrices():
    rng = np.random.default_rng(5)
    for _ in range(20):
        cuts = [np.unique(np.append(rng.integers(1, 60, 15), 60)) for _ in range(2)]
        a, b = (np.diff(cut, prepend=0) for cut in cuts)
        dense = [np.repeat(np.eye(len(x), dtype=int), x, axis=1) for x in (a, b)]
        row, column, value = overlaps(a, b)
        product = np.zeros((len(a), len(b)), int)
        product[row, column] = value
        assert (product == dense[0] @ dense[1].T).all() and (value > 0).all()
        in_a, in_b = group_numbers(a, b)
        assert sorted(zip(*shared_groups(in_a, in_b))) == [
            (i, j) for i in range(len(a)) for j in range(len(b)) if in_a[i] == in_b[j]]


def test_byte_characters_match_the_decoder():
    characters = byte_characters()
    assert sorted(characters.values()) == list(range(256))
    assert all(ByteLevel().decode([char]) == chr(byte) for char, byte in characters.items() if byte < 128)
