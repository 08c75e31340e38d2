"""Scalar column expressions: keys, season labels, flags and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels of the provider's game ids; any other id passes through unchanged.
SEASON_BY_GAME_ID = {"348": "2015", "359": "2016", "371": "2017", "380": "2018", "390": "2019", "399": "2020"}

# A decimal number as text: optional sign, digits, optional fraction; white space around it.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

# Lineup slots that do not score.
BENCH_SLOTS = ("BN", "IR")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(text) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def league_key(game_id, league_id) -> Column:
    """`<game_id>.l.<league_id>`, each part trimmed of surrounding white space."""
    return F.concat(stripped(game_id), F.lit(".l."), stripped(league_id))


def game_id_of_player(player_key) -> Column:
    """Text before the first literal '.p.'; the whole key if it has none."""
    return F.substring_index(_col(player_key), ".p.", 1)


def game_id_of_league(league_key_col) -> Column:
    """Text before the first literal '.l.' of a league key: the season's game id."""
    return F.substring_index(_col(league_key_col), ".l.", 1)


def league_id_of_league(league_key_col) -> Column:
    """Text after '.l.': the league id that a renewed league keeps across seasons."""
    return F.substring_index(_col(league_key_col), ".l.", -1)


def season_label(game_id) -> Column:
    """Season year label of a game id, or the id itself when no season is known."""
    mapping = F.create_map(*[F.lit(x) for kv in SEASON_BY_GAME_ID.items() for x in kv])
    gid = _col(game_id)
    return F.coalesce(F.try_element_at(mapping, gid), gid)


def game_result(team_key, winner_key) -> Column:
    """'W' when the team is the winner, else 'L' (ties, empty and missing winners included)."""
    return F.when(_col(team_key) == _col(winner_key), F.lit("W")).otherwise(F.lit("L"))


def is_bye_week(week, bye_text) -> Column:
    """True when the bye text equals the week in decimal; false when empty or missing."""
    return F.coalesce(_col(week).cast("string") == _col(bye_text), F.lit(False))


def is_decimal_text(text) -> Column:
    return _col(text).rlike(DECIMAL_TEXT)


def decimal_or_null(text) -> Column:
    """The text as a double when it is a decimal number, else NULL."""
    t = _col(text)
    trimmed = stripped(t)
    return F.when(t.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def number_or_null(text, dtype: str = "double") -> Column:
    """Lenient cast for provider numbers: NULL when missing, empty or not a number."""
    t = stripped(text)
    return F.when(t != "", t.try_cast(dtype))


def is_bench(pos) -> Column:
    return _col(pos).isin(*BENCH_SLOTS)
