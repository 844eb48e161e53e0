"""Structured Streaming jobs that incrementally update output tables as new files arrive.

Each call processes all files added to the input tables since the last call with the same ``out_dir``, up to
``files_per_batch`` per table per micro-batch, and returns the current result. Data may arrive out of order
and arbitrarily late, so no watermarks are used: they would drop rows that must be accounted for.
"""
