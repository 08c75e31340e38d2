"""Declared XML schemas of the provider's responses, and the checks that make a response good.

Every leaf is read as text and cast afterwards, so a missing leaf (NULL) stays distinct from an
empty one (''). Repeated elements are declared as arrays, so one element parses like several.
Paths start below the root element `fantasy_content`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Options for every parse: keep text exactly (team names carry meaningful spaces) and flag
# bodies that are not well-formed in `_corrupt_record`.
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}

CORRUPT = "_corrupt_record string"

RESOURCE_SCHEMAS = {
    "teams": "league struct<teams struct<team array<struct<team_key string, name string>>>>",
    "standings": (
        "league struct<standings struct<teams struct<team array<struct<"
        "team_key string, name string, number_of_trades string, number_of_moves string, draft_grade string, "
        "managers struct<manager array<struct<nickname string>>>, "
        "team_standings struct<rank string, playoff_seed string, points_for string, points_against string, "
        "outcome_totals struct<percentage string>>>>>>>"),
    "settings": ("league struct<settings struct<stat_categories struct<stats struct<stat array<struct<"
                 "stat_id string, name string>>>>>>"),
    "draftresults": ("league struct<draft_results struct<draft_result array<struct<"
                     "pick string, round string, team_key string, player_key string>>>>"),
    "scoreboard": (
        "league struct<scoreboard struct<matchups struct<matchup array<struct<"
        "status string, is_playoffs string, is_consolation string, is_tied string, winner_team_key string, "
        "teams struct<team array<struct<team_key string, name string, team_points struct<total string>, "
        "team_projected_points struct<total string>>>>>>>>>"),
    "roster": (
        "team struct<team_key string, name string, roster struct<players struct<player array<struct<"
        "player_key string, name struct<full string>, editorial_team_full_name string, "
        "selected_position struct<position string>, eligible_positions struct<position array<string>>, "
        "bye_weeks struct<week string>>>>>>"),
    "players": (
        "league struct<players struct<player array<struct<player_key string, name struct<full string>, "
        "player_points struct<total string>, player_stats struct<stats struct<stat array<struct<"
        "stat_id string, value string>>>>>>>>"),
    "game": "game array<struct<game_key string, code string, season string, name string>>",
}

# Element below the root that a good response of each resource holds.
CONTAINERS = {
    "teams": "league.teams", "standings": "league.standings", "settings": "league.settings",
    "draftresults": "league.draft_results", "scoreboard": "league.scoreboard", "roster": "team.roster",
    "players": "league.players", "game": "game",
}

# One schema that only records which containers are present, for classifying any response.
CONTAINER_SCHEMA = (
    "league struct<teams struct<_count string>, standings struct<_count string>, "
    "settings struct<_count string>, draft_results struct<_count string>, scoreboard struct<_count string>, "
    "players struct<_count string>>, team struct<roster struct<_count string>>, game array<struct<_count string>>")

REQUEST_KEY = ["league_key", "resource", "week", "team_key", "chunk"]

ROOT_ELEMENT = "fantasy_content"

# Parts of a document that may stand before, inside and after the root: comments and processing
# instructions go, and a CDATA section leaves one character of text (group 1).
_ASIDES = r"<!--[\s\S]*?-->|<\?[\s\S]*?\?>|<!(\[)CDATA\[[\s\S]*?\]\]>"
_ATTRIBUTES = r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
# What is left starts with an optional doctype and the root's tag: local name (1), attributes (2).
_ROOT_TAG = (r"""^\uFEFF?\s*+(?:<!DOCTYPE(?:[^\[>"']++|"[^"]*+"|'[^']*+')*+(?:\[[\s\S]*?\]\s*+)?>\s*+)?"""
             r"<(?:[\w.\-]+:)?([A-Za-z_][\w.\-]*+)(?=[\s/>])" + _ATTRIBUTES)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _without_asides(payload: Column) -> Column:
    """The body less its asides. Most bodies hold no other than the XML declaration they start with, which
    is cut off; only the rest go through the pattern, which costs more than the parse."""
    end = F.locate("?>", payload, 3)
    rest = F.when(payload.startswith("<?") & (end > 0), F.substr(payload, end + 2)).otherwise(payload)
    return _once(rest, lambda body: F.when(
        body.contains("<?") | body.contains("<!--") | body.contains("<![CDATA["), F.regexp_replace(body, _ASIDES, "$1")).otherwise(body))


def _sole_root(body: Column) -> Column:
    """The root's local name if the document ends with it, else NULL.

    The root ends where its start and end tags balance for the first time (elements of the same
    name may be nested); only white space may follow.
    """
    step = lambda t: F.when(t.startswith("</"), -1).when(t.endswith("/>"), 0).otherwise(1)
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends"))
    walk = lambda tags: F.aggregate(tags, start, lambda s, t: _once(s["depth"] + step(t), lambda depth: F.struct(
        depth.alias("depth"), (s["ends"] + F.when(depth == 0, 1).otherwise(0)).alias("ends"))))

    def named(name: Column) -> Column:
        same_name = F.concat(F.lit(r"</?(?:[\w.\-]+:)?"), F.regexp_replace(name, r"\.", r"\\."), F.lit(r"(?=[\s/>])" + _ATTRIBUTES))
        return F.when(name != "", _once(F.regexp_extract_all(body, same_name, F.lit(0)), lambda tags: F.when(
            _once(walk(tags), lambda end: (end["ends"] == 1) & (end["depth"] == 0))
            & F.rtrim(body, F.lit(" \t\r\n")).endswith(F.try_element_at(tags, F.lit(-1))), name)))

    return _once(F.regexp_extract(body, _ROOT_TAG, 1), named)


def root_name(payload: Column) -> Column:
    """Local name of the root element, or NULL if there is none or more than it in the document."""
    return _once(_without_asides(payload), _sole_root)


def declares_default_namespace(payload: Column) -> Column:
    attributes = F.regexp_extract(_without_asides(payload), _ROOT_TAG, 2)
    return F.regexp_replace(attributes, r"""=\s*(?:"[^"]*"|'[^']*')""", "= ").rlike(r"(^|\s)xmlns\s*=")


def parse(schema: str, column: str = "payload") -> Column:
    """The body parsed with a declared schema, plus `_corrupt_record` for malformed bodies."""
    return F.from_xml(F.col(column), f"{schema}, {CORRUPT}", XML_OPTIONS)


def parse_check(column: str = "payload") -> Column:
    """A parse that reads nothing but still walks the whole body, to detect malformed XML."""
    return F.from_xml(F.col(column), CORRUPT, XML_OPTIONS)


def well_formed(parsed: Column, payload: Column) -> Column:
    return parsed["_corrupt_record"].isNull() & (F.trim(payload) != "") & root_name(payload).isNotNull()


def container_present(parsed: Column, resource: str) -> Column:
    node = parsed
    for part in CONTAINERS[resource].split("."):
        node = node[part]
    return node.isNotNull()


def good(parsed: Column, resource: str, payload: Column | None = None, status: Column | None = None) -> Column:
    """Status 200, well-formed, rooted at fantasy_content and holding the resource's element."""
    payload = F.col("payload") if payload is None else payload
    status = F.col("http_status") if status is None else status
    return ((status == 200) & well_formed(parsed, payload) & (root_name(payload) == ROOT_ELEMENT)
            & container_present(parsed, resource))


def spread_for_parsing(rows: DataFrame) -> DataFrame:
    """Rows for the parse, which costs far more than an exchange. File splits keep a cluster busy; only where
    there are fewer of them than cores, as with a few small files, the rows are dealt out."""
    if rows.isStreaming or rows.rdd.getNumPartitions() >= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition("payload_id" if "payload_id" in rows.columns else "payload")


def with_parse(rows: DataFrame, schema: str | None) -> DataFrame:
    """Adds `_x`, the body parsed with `schema` (or only checked, without one), and `_root`.

    Both come out of a one-row generator, so later expressions read them as plain columns: the
    optimizer cannot copy the parse into each filter or projection that uses it.
    """
    parsed = parse(schema) if schema else parse_check()
    return spread_for_parsing(rows).select(
        "*", F.inline(F.array(F.struct(parsed.alias("_x"), root_name(F.col("payload")).alias("_root")))))


def parsed_responses(rows: DataFrame, schema: str, resource: str | None = None,
                     require_root: bool = True) -> DataFrame:
    """Rows with the body parsed once into `x`, plus `_wf` (well-formed) and `_good` (also
    status 200, rooted at fantasy_content unless `require_root` is off, and, given a resource,
    holding its element).

    `x` is NULL unless the response is good, so exploding it yields nothing for bad responses.
    The parse and the root match are computed once per row in one projection; filtering on them
    directly would let the optimizer copy the parse into the filter and run it twice.
    """
    body = F.col("payload")
    step = with_parse(rows, schema)
    wf = F.col("_x._corrupt_record").isNull() & (F.trim(body) != "") & F.col("_root").isNotNull()
    ok = (F.col("http_status") == 200) & wf
    if require_root:
        ok = ok & (F.col("_root") == ROOT_ELEMENT)
    if resource is not None:
        ok = ok & container_present(F.col("_x"), resource)
    ok = F.coalesce(ok, F.lit(False))
    out = step.select("*", F.coalesce(wf, F.lit(False)).alias("_wf"), ok.alias("_good"))
    return out.withColumn("x", F.when(F.col("_good"), F.col("_x"))).drop("_x", "_root")
