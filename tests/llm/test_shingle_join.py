import random
import re

from pyspark.sql import functions as F

from postsearch.llm import shingle_join

SCHEMA = "doc_id long, text string, n_shingles int, component_id string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and \
                    100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_corpus(rng):
    """Invented word salad with chains of edited copies and one passage that many share."""
    passage = " ".join(f"p{i}" for i in range(30))
    texts = []
    for base in range(12):
        words = [f"b{base}_{rng.randrange(400)}" for _ in range(rng.choice([5, 12, 60, 150]))]
        for copy in range(rng.choice([1, 3, 8])):
            texts.append(edited(words, rng, copy % 4))
        texts.append(passage + " " + " ".join(f"u{base}_{i}" for i in range(40)))
    texts += ["", None, "  \t\n", "One", "one", "ONE two", "one two", "one two three", "É x", "é x",
              "long " * 30_000]
    return [(i * 7, text) for i, text in enumerate(texts)]


def test_components_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    rows = made_up_corpus(rng)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(3)
    docs.write.mode("overwrite").parquet(path := spark.conf.get("spark.checkpoint.dir") + "/near-docs")
    docs = spark.read.parquet(path)
    for size, percent in ((3, 90), (5, 80), (1, 50)):
        found = {r[0]: (r[1], r[2]) for r in shingle_join.similar_documents(docs, size, percent).collect()}
        assert found == components(rows, size, percent)


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 3)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(80)]
    rows = [(i, edited(words, rng, i % 3)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in shingle_join.similar_documents(docs, 3, 80).collect()}
    assert found == components(rows, 3, 80)


def test_empty_table_and_columns_kept(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert shingle_join.similar_documents(docs).count() == 0
    docs = spark.createDataFrame([(1, "a b c d e f", 5, "x"), (2, "a b c d e f", 6, None),
                                  (None, "a b c d e f", 7, "y"), (3, None, 8, "z")], SCHEMA)
    kept = shingle_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["n_shingles"] for r in kept.collect()) == [5, 7, 8]


def test_long_lists_of_ids_are_not_built_on_one_machine(spark, tmp_path):
    # Above Spark's own limit for small files, so only a hint could broadcast it.
    ids = spark.range(2_000_000).select((F.xxhash64("id")).alias("doc_id"))
    docs = spark.range(10).withColumnRenamed("id", "doc_id")
    joined = docs.join(shingle_join._joinable(ids, str(tmp_path / "ids")), "doc_id", "left_semi")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
