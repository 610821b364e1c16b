"""Streaming jobs that incrementally update tables from raw files in landing directories.

Rows can arrive weeks late or with unparseable timestamps, and none may be dropped, so no job uses
a watermark. Given the same input rows, each job's table matches its batch counterpart, regardless
of arrival order, batch sizes and restarts.
"""
