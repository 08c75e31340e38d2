"""Fantasy-football league analytics on Spark.

Turns stored provider responses and flat pull logs into typed tables, joins them into one
player-week table, and derives league, player, draft and roster reports, over any number of
leagues and seasons at once.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
