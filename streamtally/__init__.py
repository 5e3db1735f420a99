"""streamtally: ingest news-event lines and count events with PySpark, in batch and as streams.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators such as timed groups, ranking and sketches), ``sources`` and
``sinks`` (tables, files, channels, sharded streams), ``streaming``
(Structured Streaming jobs and runners) and ``plans`` (the jobs, each a
function of a session and a table folder).
"""

__version__ = "0.1.0"
