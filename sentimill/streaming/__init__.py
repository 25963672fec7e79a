"""Structured Streaming jobs that process files as they are appended to an input table.

By default, a job processes all available files, stops and returns its output table. With
``poll_seconds``, it keeps running and polls for new files at that interval. Restarting with the
same ``output_dir`` resumes processing with exactly-once semantics. No job uses a watermark, because
late-arriving rows must always be included.
"""
