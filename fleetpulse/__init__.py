"""fleetpulse: health analytics for a fleet of database servers on Spark.

Telemetry landed from many servers (wait statistics, file I/O counters,
sampled performance counters, running requests, job history, replication and
availability-group state, process lists) is turned into health metrics and
tagged metric points with DataFrame and Structured Streaming jobs.

Layout:

- ``sources``   typed reads of landed telemetry and input validation
- ``functions`` column helpers shared by operators (points, tags, rounding,
  time decoding, skew-safe neighbour and segment helpers)
- ``operators`` pure ``DataFrame -> DataFrame`` metric and analysis operators
- ``sinks``     history tables, current-value tables, payloads and delivery
- ``plans``     whole jobs that read a folder of tables, run operators and
  keep their state (archives, ledgers, history)
- ``streaming`` the same jobs over streams with watermarks and checkpoints
"""

__version__ = "0.1.0"
