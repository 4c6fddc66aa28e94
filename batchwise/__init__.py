"""batchwise: batch analytics jobs on Spark DataFrames.

Five workloads share this package:

* cohort retention over daily bike-trip batches (``operators.cohort``, ``plans.cohort_jobs``),
* loan portfolio profiling (``operators.loans``),
* item-to-item cosine similarity over ratings (``operators.similarity``),
* item-based collaborative filtering (``operators.item_cf``),
* n-gram autocomplete over a text corpus (``operators.autocomplete``).

Every operator is a function from DataFrames to a lazy DataFrame built from
built-in Spark expressions, so Catalyst prunes columns, pushes filters to the
scan and chooses join strategies. Readers and writers live in ``sources``,
column expressions shared by several workloads in ``functions``, path-in /
path-out jobs in ``plans`` and Structured Streaming jobs in ``streaming``.
"""

__version__ = "0.1.0"
