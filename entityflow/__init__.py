"""Named-entity extraction over message logs and tables, built on Spark DataFrames.

Requests arrive as JSON messages; entities are extracted with offline rules or
a supplied model, repeated mentions are dropped, and keyed JSON results are
written. The same transforms run on static tables and Structured Streaming.
"""

__version__ = "0.1.0"
