"""Incremental jobs on Structured Streaming: the games table kept current as fetches land, and the
daily team sentiment kept current as articles arrive."""
