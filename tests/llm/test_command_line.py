"""Test the operators through the command-line entry point, as a scheduler would run them."""

from airshed.llm.__main__ import main
from tests.support import collect_tuples


def test_job_writes_output(spark, data_dir, tmp_path):
    main(["chat", f"--data={data_dir}", f"--output={tmp_path}/formatted"])
    assert set(
        collect_tuples(spark.read.parquet(f"{tmp_path}/formatted"), "verified")
    ) == {(True,)}
