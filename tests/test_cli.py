from postsearch.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, data_dir, tmp_path):
    assert {"search", "ingest_feed", "search_batch"} <= set(job_names())
    out = str(tmp_path / "top")
    assert main(["top_users_by_followers", f"{data_dir}/sf0.01", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
