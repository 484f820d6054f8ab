"""rivulet: keyed, ordered batch and stream analytics on Spark DataFrames.

The package is a set of plain ``DataFrame -> DataFrame`` operators that work
with ``df.transform`` and on both batch and streaming inputs:

* ``rivulet.sources``   - text and table readers, stream readers, sinks
* ``rivulet.functions`` - Column-level helpers (parsing, text) and the
  user-function wrappers (map, filter, flat map, reduce, fold, process,
  keyed state)
* ``rivulet.operators`` - rolling keyed aggregates, chunked state, joins,
  routing, sessions and watermarks, iteration, sketches
* ``rivulet.streaming`` - the same operators driven micro-batch by
  micro-batch with per-key state carried in checkpointed tables
* ``rivulet.plans``     - ready-made jobs over the project tables, each a
  function of ``(spark, data_dir)``
"""

import sys

from pyspark import cloudpickle

# Worker processes receive the package's functions by value, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
