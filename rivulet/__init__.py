"""rivulet: ingest, number and archive streams of timestamped records with PySpark.

The package turns line-delimited feeds (HTTP responses, files dropped in landing
folders, or a seeded random generator) into stamped records, numbers them per
feed so that consumers can read offset ranges and trim what they committed, and
keeps them in checkpointed JSON, ORC, CSV or Parquet archives.  Everything is
expressed with DataFrames, Spark SQL functions, Structured Streaming and the
Python Data Source API, so Catalyst plans it and executors do the work.

Subpackages:

* ``functions``  column expressions (UTF-8 decoding, line framing, time, random text)
* ``sources``    table readers, the ``random_alpha`` and ``http_lines`` data sources,
                 the landing-folder reader
* ``operators``  DataFrame transforms: typed views, captures, landings, offset log,
                 record quality and arrival statistics
* ``sinks``      archive writers/readers and the console preview
* ``streaming``  long-running jobs built from the above
* ``plans``      ready-made jobs over a folder of feed tables, one function each
"""

import sys

from pyspark import cloudpickle

from rivulet.session import build_session, run_dir, shared_dir

# Python workers receive the package's functions and data source classes by value,
# so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "shared_dir", "run_dir"]
