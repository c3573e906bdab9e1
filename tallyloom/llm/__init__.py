"""Operators that prepare training data for language models. Nothing else in Tallyloom depends on them.

Inputs are DataFrames with ``doc_id`` and ``text`` columns. Row-wise operators add their result columns, overwriting
any with the same names and preserving the rest. Operators that compare documents run Spark jobs eagerly and store
their intermediate tables under ``spark.checkpoint.dir``.

All operators accept extra columns of any name and type, never truncate input text, and return an empty result with
the usual schema for empty input.
"""
