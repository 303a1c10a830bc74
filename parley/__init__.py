"""parley: chat-room data processing on Apache Spark.

The package turns the raw logs of a chat service (socket frames, connection
events, logins, page requests) and its stored tables (rooms, users,
messages) into validated, resolved and aggregated DataFrames.  Every
operator is a plain function from DataFrames to a DataFrame, built from
Spark's own column expressions so that Catalyst can prune, push down and
plan it; the few jobs that write tables live in ``parley.plans`` and the
continuous versions in ``parley.streaming``.
"""

__all__ = ["schemas", "session"]
