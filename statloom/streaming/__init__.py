"""Structured Streaming versions of the jobs.

``queries`` holds the streaming operators: each takes a streaming DataFrame, a sink folder
and a checkpoint folder and returns a started ``StreamingQuery``. Restarting a query with
the same checkpoint resumes exactly where it stopped: the file sink and the
``batch_id``-keyed ``foreachBatch`` writes make replays idempotent.

``jobs`` runs them over a folder of tables with ``trigger(availableNow=True)`` and returns
the final sink contents.
"""
