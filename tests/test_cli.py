"""The command-line runner."""

from tidemark.__main__ import available_queries, main


def test_lists_queries(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "ranked_messages" in names and "current_amounts" in names
    assert set(names) == set(available_queries())


def test_runs_a_query(spark, small_dir, workdir):
    assert main(["customer_spend", small_dir, f"{workdir}/out", "--format", "json"]) == 0
    written = spark.read.json(f"{workdir}/out")
    assert written.count() == spark.read.parquet(f"{small_dir}/customer_orders.parquet").select("customer_id").distinct().count()
