"""tallyflow: keyed batch and stream analytics on Spark DataFrames.

The package turns raw feeds (cab status reports, site visit lines, sales
lines, keyed readings, person records, text lines) into typed tables,
grouped reports, running per-record aggregates, time-window reports and
stateful stream outputs.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the work and
Spark distributes it.

Sub-packages:

* ``functions``  column expressions for parsing and formatting fields
* ``sources``    table readers, fixed record layouts, streaming readers
* ``sinks``      text line writers (delimited, tuple text, rolling folders)
* ``operators``  joins, grouped aggregates, running aggregates, windows,
                 block sums, distinct counts
* ``plans``      the jobs, one function per report
* ``streaming``  Structured Streaming forms of the per-record jobs
"""

__version__ = "0.1.0"
