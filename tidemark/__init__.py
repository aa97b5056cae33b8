"""tidemark: PySpark jobs for marketplace database change streams.

Decode change envelopes, keep audit and version logs, resolve current state
despite duplicate and late events, and build marts, reports, quality checks
and pipeline-health figures -- in batch or with Structured Streaming.
Ready-to-run jobs live in ``tidemark.queries``.
"""

__version__ = "0.1.0"
