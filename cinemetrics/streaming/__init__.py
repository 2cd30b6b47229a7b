"""Structured Streaming jobs that keep the analyses current as lines land.

Each micro-batch is decoded once and folded into tables that hold the current state.  A batch that runs
again after a stop is not added twice, so a restart neither loses nor double-counts a line.
"""
