"""Multi-step plans: the master player-week table, current tables merged from pulls, exports."""
