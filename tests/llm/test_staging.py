"""Test that a failed pipeline resumes at the unfinished stage and reruns when its input changes."""

import pytest
from pyspark.sql.functions import concat, lit

from pricepanel.llm.staging import run_stages
from tests.llm.corpora import make_documents_df


def test_runs_only_incomplete_or_stale_stages(spark, tmp_path):
    calls, failing_stages = [], {"b"}

    def make_append_stage(letter):
        def stage(spark, docs, data_dir):
            calls.append(letter)
            if letter in failing_stages:
                raise OSError("stopped")
            return docs.withColumn("text", concat("text", lit(letter)))

        return letter, stage

    def run_and_collect_texts():
        result_df = run_stages(
            spark,
            [*map(make_append_stage, "abc")],
            str(tmp_path),
            str(tmp_path / "out"),
        )
        assert result_df.columns == ["doc_id", "text", "lang", "source"]
        return sorted(row.text for row in result_df.collect())

    input_path = str(tmp_path / "documents.parquet")
    make_documents_df(spark, ["1"]).write.parquet(input_path)
    with pytest.raises(OSError):
        run_and_collect_texts()
    failing_stages.clear()
    assert run_and_collect_texts() == run_and_collect_texts() == ["1abc"]
    assert calls == [*"abbc"]
    make_documents_df(spark, ["2"]).write.parquet(input_path, mode="append")
    assert run_and_collect_texts() == ["1abc", "2abc"]
    assert calls == [*"abbcabc"]
