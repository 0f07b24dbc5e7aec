"""Tests for the physical plan properties that the reports rely on at scale."""

import re

import pytest
from pyspark.sql.functions import current_date
from motorledger.plans import registrations
from motorledger.quality.audit import lender_audit_sample
from motorledger.sinks.workbooks import Sheet, month_stem, render_rows
from motorledger.sources.inputs import Inputs
from tests.comparing import get_physical_plan


def get_file_scans(df) -> list[str]:
    return re.findall("FileScan.*", get_physical_plan(df))


@pytest.fixture
def inputs(spark, small_dir, configured):
    configured({"spark.sql.maxMetadataStringLength": "2000"})
    return Inputs(spark, small_dir)


def test_audit_sample_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(lender_audit_sample(spark, small_dir))
    assert re.search("WindowGroupLimit.*25, Partial", plan)


def test_rows_are_rendered_to_xml_after_shuffle(spark):
    sheet = Sheet("tab", spark.range(3), current_date(), ["id"])
    post_shuffle, _, pre_shuffle = get_physical_plan(
        render_rows([sheet], month_stem, 2)
    ).partition("Exchange")
    assert "<row" in post_shuffle and "<row" not in pre_shuffle
