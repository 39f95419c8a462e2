"""sensorflow: sensor telemetry and irrigation control on Spark.

The package turns a landed feed of JSON sensor messages into a sensor registry
and a measurement history, quarantines malformed messages, reports on the
history (statistics, latest readings, rolling means, map data), decides valve
commands for the sprinklers, and retires sensors that have gone quiet.

Layout:

* ``functions``  column expressions (payload decoding, clock parsing, topics)
* ``sources``    fixed schemas, table readers and the versioned table store
* ``operators``  DataFrame -> DataFrame operators, free of I/O
* ``plans``      jobs and reports that read tables, run operators, write results
* ``streaming``  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
