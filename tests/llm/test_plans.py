"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from airshed.llm import queries
from airshed.llm.duplicates import drop_near_duplicates
from airshed.llm.personal_data import redact_personal_data
from airshed.llm.quality import drop_low_quality


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report", [queries.quality_report, queries.license_report, queries.url_report]
)
def test_report_reads_two_columns_with_one_python_eval_and_no_shuffle(
    spark, data_dir, plan, report
):
    plan_text = plan(report(spark, data_dir))
    assert "Exchange" not in plan_text and plan_text.count(") ArrowEvalPython") == 1
    assert re.search(r"ReadSchema: struct<\w+_id:bigint,(text|url):string>", plan_text)


@pytest.mark.parametrize("step", [drop_low_quality, redact_personal_data])
def test_transform_has_one_python_eval_and_does_not_shuffle_text(
    spark, data_dir, plan, step
):
    plan_text = plan(step(queries.read_table(spark, data_dir, "documents")))
    assert plan_text.count(") ArrowEvalPython") == 1 and not re.search(
        r"\) Exchange\nInput .*\b(row|text)#", plan_text
    )


def test_deduplication_applies_bloom_filter_before_single_document_shuffle(
    spark, data_dir, plan, no_broadcasts
):
    plan_text = plan(
        drop_near_duplicates(queries.read_table(spark, data_dir, "documents"))
    )
    (shuffle,) = re.finditer(r"\) Exchange\nInput .*\brow#", plan_text)
    assert re.search(
        r"\) Filter\nInput .*_bits#",
        plan_text[: shuffle.start()].rpartition(") BroadcastHashJoin")[2],
    )
