"""The manifest against trees built plainly in memory, on small invented rows."""
import hashlib

import pytest
from pyspark.sql import functions as F

from postsearch.llm.merkle_log import FAN, folded, position, postorder_log, row_digest, siblings, write_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """(root, path of every leaf): levels of runs of FAN until one node is left."""
    level, above = list(leaves), [[i] for i in range(len(leaves))]
    paths = [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[at:at + FAN] for at in range(0, len(level), FAN)]
        for at, below in enumerate(above):
            run = runs[at // FAN]
            for leaf in below:
                paths[leaf].append(("".join(run[:at % FAN]), "".join(run[at % FAN + 1:])))
        above = [sum(above[at:at + FAN], []) for at in range(0, len(above), FAN)]
        level = [sha("".join(run)) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("leaves, top", [(1, 0), (1, 4), (2, 1), (8, 1), (9, 2), (64, 2), (65, 3), (513, 4), (4096, 4)])
def test_places_follow_from_subtree_sizes(leaves, top):
    level, log = [str(i) for i in range(leaves)], postorder_log([str(i) for i in range(leaves)], top)
    places = []
    for height in range(top + 1):
        for index, node in enumerate(level):
            places.append(position(height, index, leaves, top))
            assert log[places[-1]] == node
        level = [sha("".join(level[at:at + FAN])) for at in range(0, len(level), FAN)]
    assert sorted(places) == list(range(len(log)))


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs(spark, tmp_path, levels):
    sizes = {None: 3, "": 1, "de": 8, "en": 150, "fr": 9, "É": 65}
    rows = [(i, tree, f"t{i % 100}", "w", "p") for i, tree in enumerate(t for t, n in sizes.items() for _ in range(n))]
    rows += [rows[-1], (None, "de", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, tree string, text string, width string, place string")
    result = write_manifest(docs.select("doc_id", "tree", row_digest(F.col("doc_id"), F.col("text")).alias("digest")),
                            str(tmp_path / "m"), "doc_id", levels=levels)
    found = sorted(map(tuple, result.withColumn("again", folded(F.col("digest"), F.col("path"))).withColumn(
        "siblings", siblings(F.col("path"))).select(
        "tree", "doc_id", "digest", "subroot", "root", "siblings", "again").collect()), key=str)

    def value(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    trees = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    plain = {}
    for tree in trees:
        mine = sorted((r for r in rows if r[1] == tree), key=lambda r: (r[0] is not None, r[0] or 0))
        leaves = [sha(value(r[0]) + value(r[2])) for r in mine]
        plain[tree] = (mine, leaves, *plain_tree(leaves))
    root, tops = plain_tree([plain[tree][2] for tree in trees])
    expected = [(tree, row[0], leaf, plain[tree][2], root, "".join(a + b for a, b in path + tops[number]), root)
                for number, tree in enumerate(trees)
                for row, leaf, path in zip(plain[tree][0], plain[tree][1], plain[tree][3])]
    assert found == sorted(expected, key=str)


def test_altered_rows_fail_and_empty_tables_pass(spark, tmp_path):
    rows = spark.createDataFrame([(i, "x", f"Text {i}") for i in range(20)], "doc_id long, tree string, text string")
    proofs = write_manifest(rows.withColumn("digest", row_digest(F.col("text"))), str(tmp_path / "a"), "doc_id")
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    again = proofs.select("doc_id", (folded(row_digest(changed), F.col("path")) == F.col("root")).alias("ok"))
    assert {r[0]: r[1] for r in again.collect()} == {i: i % 2 == 1 for i in range(20)}
    empty = write_manifest(rows.limit(0).withColumn("digest", F.lit("")), str(tmp_path / "b"), "doc_id")
    assert empty.count() == 0
