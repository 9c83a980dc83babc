"""statloom: statistics on large tables and streams, written as Spark DataFrame jobs.

Five families of jobs, each a composition of DataFrame transformations that Spark plans
and runs:

* key-level sampling of transactions (exact and hashed, batch and streaming) with
  running means and standard deviations;
* word, token and letter statistics over keyed texts, with pooled partial moments;
* set difference and dense-to-sparse matrix reshaping;
* per-word regression of a rating on word frequency with t-tests and Bonferroni
  correction;
* item-based collaborative filtering that completes target products' ratings.

Sub-packages:

``functions``  Column expressions (tokenizers, hashes, Student-t tail).
``sources``    Readers and parsers for the raw inputs, and table sinks.
``operators``  DataFrame-to-DataFrame operators.
``plans``      End-to-end jobs over a folder of tables.
``streaming``  Structured Streaming versions of the jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (pandas UDFs, user mappers and reducers) is shipped by
# value, so executors need pyspark and pandas but not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
