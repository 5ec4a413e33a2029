"""The window network against plain loops, and on text that it has not seen."""
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsearch.llm import pseudo_likelihood as scoring

SIZE = 50
SCHEMA = "doc_id long, ids binary, row int, times string, found string"


def table(spark, texts):
    """Texts as ids with an end mark, among columns named like the operator's own."""
    rows = [(i, None if ids is None else np.array([*ids, 2], np.int32).tobytes(), i, "t", "f") for i, ids in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def scores(rows, network):
    found = rows.select("doc_id", scoring.scored(F.col("ids"), rows, network).alias("f")).orderBy("doc_id").collect()
    return [tuple(r["f"]) for r in found]


def sentences(rng, n):
    """Each id is mostly followed by the next one, within one of two halves."""
    text = [rng.randrange(40)]
    while len(text) < n:
        last = text[-1]
        text.append(last // 20 * 20 + (last + 1) % 20 if rng.random() < 0.9 else rng.randrange(40))
    return text


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(1)
    return scoring.train_network(table(spark, [sentences(rng, 400) for _ in range(200)]), SIZE, rounds=2)


def test_scores_agree_with_plain_loops(spark, trained):
    texts = [[3, 4, 5, 49, 0, 0, 7], [1], [], None, [3, 4, 5, 49, 0, 0, 7], [9, 8] * 3000]
    vectors, places, outputs, tokens = (part.astype(float) for part in trained.parts())

    def plain(text):
        total = 0.0
        for at, token in enumerate(text):
            summed = np.zeros(scoring.WIDTH)
            for place, step in zip(places, (-2, -1, 1, 2)):
                inside = 0 <= at + step < len(text)
                summed += place * vectors[trained.inputs[text[at + step]] if inside else scoring.EDGE]
            weights = [math.exp(np.tanh(summed) @ out) * usual for out, usual in zip(outputs, trained.overall)]
            same = [other for other in range(SIZE) if trained.classes[other] == trained.classes[token]]
            shares = {other: math.exp(np.tanh(summed) @ tokens[trained.rank[other]]) * trained.share[trained.rank[other]]
                      for other in same}
            total += math.log(weights[trained.classes[token]] / sum(weights)) + math.log(shares[token] / sum(shares.values()))
        return total

    found = scores(table(spark, texts), trained)
    assert [n for _, n in found] == [7, 1, 0, 0, 7, 6000]
    assert [value for value, _ in found] == pytest.approx([plain(text or []) for text in texts], rel=1e-4)


def test_chances_of_all_tokens_add_up(trained):
    ids = np.array([[5, token, 7] for token in range(SIZE)]).ravel()
    assert np.exp(trained.log_chances(ids, np.full(SIZE, 3))[1::3]).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_text_is_predicted_better_than_by_frequency(spark, trained):
    rng = random.Random(2)
    text = sentences(rng, 2000)
    mixed = rng.sample(text, len(text))
    (known, _), (shuffled, _) = scores(table(spark, [text, mixed]), trained)
    # All 40 ids are about equally frequent.
    assert known > 0.5 * len(text) * math.log(1 / 40) > shuffled


def test_neighbours_tell_tokens_of_one_class_apart(spark, monkeypatch):
    monkeypatch.setattr(scoring, "CLASSES", 1)
    monkeypatch.setattr(scoring, "CHUNK", scoring.STEP)
    rng = random.Random(4)
    network = scoring.train_network(table(spark, [sentences(rng, 400) for _ in range(200)]), SIZE, rounds=5)
    assert len(set(network.classes[:40])) == 1
    ids = np.array([[left, token, left + 2] for left in (5, 25) for token in range(SIZE)]).ravel()
    near, far = np.exp(network.log_chances(ids, np.full(2 * SIZE, 3))[1::3]).reshape(2, SIZE)
    assert near.sum() == pytest.approx(1, abs=1e-4) and far.sum() == pytest.approx(1, abs=1e-4)
    assert near[6] > 2 * far[6] and far[26] > 2 * near[26]


def test_gradient(trained):
    # AdaGrad's first step has the sign of the gradient, so compare signs with small changes.
    network = scoring.WindowNetwork.__new__(scoring.WindowNetwork)
    network.__dict__.update(trained.__dict__, parameters=trained.parameters.copy())
    ids, counts = np.array([4, 5, 6, 30, 31, 2, 3]), np.array([4, 3])
    around, at = scoring.laid_out(network.inputs[ids], counts)
    classes = np.full(len(around), -1)
    classes[at] = network.classes[ids]
    before = network.parameters.copy()
    network.learn(around, classes[scoring.SIDE:-scoring.SIDE], np.zeros_like(before))
    moved, network.parameters = network.parameters - before, before
    rows = [*network.inputs[ids], scoring.EDGE, *range(scoring.EDGE + 1, len(before))]
    for row in rows[::3]:
        for column in (0, 17):
            loss = []
            for change in (-0.01, 0.01):
                before[row, column] += change
                loss.append(network.log_chances(ids, counts).sum())
                before[row, column] -= change
            if abs(loss[1] - loss[0]) > 1e-3:
                assert np.sign(loss[1] - loss[0]) == np.sign(moved[row, column])


def test_learns_from_the_end_of_long_texts(spark):
    filler = [1, 2, 3, 4] * 5000
    probe = table(spark, [[10, 11, 12] * 20])
    ordered, mixed = (scores(probe, scoring.train_network(table(spark, [filler + end]), SIZE))[0][0]
                      for end in ([10, 11, 12] * 2000, random.Random(3).sample([10, 11, 12] * 2000, 6000)))
    assert ordered > mixed + 10


def test_without_text_all_tokens_are_alike(spark, trained):
    for texts in ([], [None, []]):
        network = scoring.train_network(table(spark, texts), SIZE)
        assert scores(table(spark, [[1, 2, 3]]), network)[0][0] == pytest.approx(3 * math.log(1 / SIZE))
    assert scores(table(spark, []), trained) == []
