"""Structured Streaming jobs.

Each job stores its table and checkpoint in a single ``output`` directory. A run processes all available data and
then stops; the next run with the same directory resumes from the checkpoint, even after a crash. To run a stream
continuously, use the ``start_*`` functions in ``sinks``.
"""
