"""Which response bodies are whole documents; all bodies here are made up for the tests."""

import pytest

from leaguelens.sources import payloads as P
from leaguelens.sources.xml import declares_default_namespace

GOOD = "<fantasy_content><league><teams><team><team_key>1.l.2.t.3</team_key></team></teams></league></fantasy_content>"
CASES = {
    "plain": (GOOD, "ok"),
    "text behind the root": (GOOD + "junk", "malformed"),
    "element behind the root": (GOOD + "<b/>", "malformed"),
    "open element behind the root": (GOOD + "<b>", "malformed"),
    "second root of the same name": (GOOD + GOOD, "malformed"),
    "comment and white space behind the root": (GOOD + "\n<!-- <b> --> ", "ok"),
    "two instructions first": ("<?xml version='1.0'?><?style a='>'?>" + GOOD, "ok"),
    "comment after the doctype": ("<!DOCTYPE fantasy_content><!-- x -->" + GOOD, "ok"),
    "long comment first": ("<!--" + "x" * 5000 + "-->" + GOOD, "ok"),
    "prefixed names": (GOOD.replace("</", "</y:").replace("<", "<y:").replace("<y:/y:", "</y:").replace(
        "<y:fantasy_content>", "<y:fantasy_content xmlns:y='u'>", 1), "ok"),
    "root nested in itself": (GOOD.replace("<league>", "<fantasy_content/><fantasy_content></fantasy_content><league>"), "ok"),
    "other root": ("<error><description>no</description></error>", "error_document"),
    "cut off": (GOOD[:60], "malformed"),
}


@pytest.fixture(scope="module")
def classes(spark):
    rows = [(i, "1.l.2", "teams", 200, body) for i, (body, _) in enumerate(CASES.values())]
    df = spark.createDataFrame(rows, "payload_id long, league_key string, resource string, http_status int, payload string")
    return {r["payload_id"]: r for r in P.classify_payloads(df).collect()}


@pytest.mark.parametrize("number,name", list(enumerate(CASES)))
def test_document_class(classes, number, name):
    assert classes[number]["status"] == CASES[name][1]


def test_default_namespace(spark):
    rows = [("<a b='>' xmlns='u'/>", True), ("<a b='xmlns=1'/>", False), ("<a xmlns:y='u'/>", False)]
    df = spark.createDataFrame(rows, "payload string, expected boolean")
    assert all(r[0] == r[1] for r in df.select(declares_default_namespace(df.payload), "expected").collect())
