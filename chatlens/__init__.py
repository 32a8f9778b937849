"""chatlens: Spark-native text mining for customer-support chats.

The package turns raw chat transcripts, FAQ exports and free-text documents
into typed relations (transcripts, speaker turns, annotated sentences), runs
reports over them, and finds a corpus's themes with TF-IDF, latent semantic
analysis and LDA topic models.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions and MLlib, so Catalyst plans the
work and it scales with the cluster.

Layout:

* ``functions`` - column expressions (escapes, ids, dates, words, markup).
* ``sources``   - readers of raw export lines, archives, JDBC, and sinks.
* ``operators`` - relational operators: turns, transcript reports, terms,
  vectors, LSA, LDA and sentence annotation.
* ``plans``     - whole jobs that read a folder of tables and run operators.
* ``streaming`` - Structured Streaming versions of the chat jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, mapInPandas) receive the engine's code by value,
# so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
