"""Mixing sources against a plain restatement of its rules, on small invented rows."""
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postsearch.llm.mixing import count_words, first_words, mix_sources, mixed_texts

SCHEMA = "doc_id long, text string, source string, size string, part string, taken string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shares(sizes):
    """Deal out what is left by weight until no source is above three times its size."""
    names = sorted((name for name in sizes if name is not None), key=lambda name: name.encode())
    weight = dict(zip(names + [None] * (None in sizes), [5, 2, 1] * len(sizes)))
    target, left, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and free:
        each = left / sum(weight[name] for name in free)
        for name in free:
            target[name] += each * weight[name]
        left = sum(max(0, target[name] - 3 * sizes[name]) for name in free)
        free = {name for name in free if target[name] < 3 * sizes[name]}
        target = {name: min(t, 3 * sizes[name]) for name, t in target.items()}
    return target


def corpus(sizes, rng):
    texts = [(source, " \t\n"[rng.randrange(3)].join("x" * rng.randint(1, 4) for _ in range(n)))
             for source, counts in sizes.items() for n in counts]
    return [(i, text, source, "s", "p", "t") for i, (source, text) in enumerate(texts)]


@pytest.mark.parametrize("seed", range(3))
def test_budgets_are_met_to_the_word(spark, seed):
    rng = random.Random(seed)
    rows = corpus({"a": [1, 2], "b": [rng.randint(0, 30) for _ in range(40)], "B": [5] * 7, None: [3, 200],
                   "é": [1], "z": [900]}, rng)
    rows += [(100, None, "a", None, None, None), (101, "", "empty", None, None, None), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).select("row.*", F.col("size").alias("n"), "source_size", "target",
                                     F.col("taken").alias("got")).drop("size", "taken").collect()
    held, taken = defaultdict(int), defaultdict(int)
    for row in found:
        assert row["n"] == len(words(row["text"])) and row["got"] <= 3 * row["n"]
        held[row["source"]] += row["n"]
        taken[row["source"]] += row["got"]
    expected = shares(held)
    assert len(found) == len(rows)
    for row in found:
        assert row["source_size"] == held[row["source"]]
        assert row["target"] == pytest.approx(expected[row["source"]])
    assert all(abs(taken[name] - expected[name]) <= 0.5 + 1e-6 for name in held)


def test_order_and_partitioning_do_not_matter(spark):
    rows = corpus({"a": range(50), "b": [4] * 30}, random.Random(1))
    one = mix_sources(spark.createDataFrame(rows, SCHEMA).coalesce(1)).select("row.doc_id", "taken")
    other = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)).select("row.doc_id", "taken")
    assert sorted(one.collect()) == sorted(other.collect())


def test_texts_of_the_mix_hold_the_words_taken(spark):
    rows = corpus({"a": [5, 9, 1], "b": [100, 40], "c": [300]}, random.Random(2))
    mix = mix_sources(spark.createDataFrame(rows, SCHEMA))
    expected = {r[0]: r[1] for r in mix.select("row.doc_id", "taken").collect() if r[1]}
    found = defaultdict(int)
    for doc_id, whole, text in mixed_texts(mix).select("row.doc_id", "row.text", "text").collect():
        assert whole.startswith(text)
        found[doc_id] += len(words(text))
    assert found == expected


def test_words_and_empty_tables(spark):
    long = "w " * 100_000
    rows = spark.createDataFrame([(" a b  c ", 1), (long, 99_999), ("", 0), (None, 1)], "text string, n int")
    found = rows.select(count_words(F.col("text")), first_words(F.col("text"), F.col("n"))).collect()
    assert [tuple(r) for r in found] == [(2, " a b"), (100_000, long[:199_997]), (0, ""), (0, None)]
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
