"""Incremental jobs over feeds that arrive as new files.

Each job reads both feeds with ``readStream`` and declared schemas, and adds one summary per
micro-batch to its store (see ``partials``).  A batch that is replayed after a stop is counted once.
"""
