"""Responses are parsed once in a job, and documents are told apart whatever stands around their root."""

import re

import pytest

from leaguelens import jobs
from leaguelens.sources import xml as X


def parses(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_xml")


# Made-up bodies: declarations, asides and white space around the root, and what is no document.
@pytest.mark.parametrize("body, root", [
    ("<?xml version='1.0'?><a></a> \t\r\n", "a"), ("<?xml?><?style x?><a></a>", "a"), ("<?xml?><!-- <b> --><a><![CDATA[<a>]]></a>", "a"),
    ("<a\n></a\n>\n", "a"), ("<?xml?><a/><b/>", None), ("<?>?><a/>", "a"), ("<?xml", None), ("<?xml?>", None), ("<a></a>x", None)])
def test_root_name(spark, body, root):
    df = spark.createDataFrame([(body,)], "payload string")
    assert df.select(X.root_name(df.payload)).first()[0] == root


def test_league_tables_reuse_the_classification(spark, data_root):
    assert parses(jobs.parse_league_tables(spark, data_root)) == 0


def test_validation_reuses_the_classification(spark, data_root):
    assert parses(jobs.validate_payloads(spark, data_root)) == 0


def test_rosters_are_parsed_once_for_the_refetch_plan(spark, data_root):
    plan = jobs.refetch_plan(spark, data_root)._jdf.queryExecution().optimizedPlan().toString()
    # Only the classification of other responses still names them, in its cases.
    assert "= scoreboard)" in plan and not re.search(r"= roster\)(?! THEN)", plan)
