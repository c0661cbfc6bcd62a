"""Incremental jobs on Structured Streaming: each run loads what landed since the last one.

By default a run uses ``trigger(availableNow=True)``: a scheduled run
processes every file that arrived since the previous run (however many runs
were missed) and stops. With ``every`` the query keeps running at that
interval instead. Progress is kept in a checkpoint folder, so a run that
dies is resumed by the next one without losing or repeating rows.
"""
