"""Streaming queries that keep a store's tables up to date.

Sensors upload weeks late and some have incorrect clocks, so no event-time watermark is safe: it would drop
valid data, but without one Spark's state store grows without bound. These streams persist long-lived state in
the partitioned tables instead, and each micro-batch reads only the data it affects. Live energy also uses the
state store for recent minutes, and falls back to the tables for all others.
"""
