"""Streaming jobs over stored responses: fetch rates, live scores and ingest counts."""
