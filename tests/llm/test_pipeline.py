"""Every stage of the corpus pipeline on a small invented corpus."""
import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]

    def text(n=60):
        return " ".join(rng.choices(words, k=n))

    passage, near = text(40), text(100)
    texts = [text() for _ in range(20)]
    rows = [*texts, texts[0].upper(), near, near + " more", text(30) + " " + passage + " " + text(30), None, "", "12 !?"]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(rows)], schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, left = docs, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, kept, str(tmp_path))
        if number < 4:
            assert found.columns == docs.columns
        found.write.parquet(str(tmp_path / f"stage{number}"))
        kept = spark.read.parquet(str(tmp_path / f"stage{number}"))
        left.append({r["doc_id"] for r in kept.select("doc_id").collect()})
    known = set(range(24))
    # Equal texts keep the larger id, similar ones the smaller.
    assert left == [known, known - {0}, known - {0, 22}, known - {0, 22, 23}, known - {0, 22, 23}]
    assert all(len(r["samples"]) == 2 and all(s["restores"] for s in r["samples"]) for r in kept.collect())
