from quadpulse.llm import __main__ as command
from tests.helpers import assert_rows
from tests.llm.corpus import make_documents


def test_writes_query_result_to_new_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    make_documents(spark, ["one\ntwo"]).write.parquet(f"{tmp_path}/documents.parquet")
    command.main(["line-dedup", "--data", str(tmp_path), "--to", f"{tmp_path}/out"])
    assert_rows(spark.read.parquet(f"{tmp_path}/out").drop("kept_sha256"), [(0, 2, 0)])
