"""streamtally: clickstream and text-stream analytics on Spark DataFrames.

The package turns raw access-log topic records, landed text files, log-agent
events and visitor lines into click counters, word counts and filtered streams.
Every operator is a plain function from DataFrame to DataFrame built from Spark's
built-in expressions, so the same code serves batch tables and Structured
Streaming queries.

Layout:
  functions/  column expressions (tokenizing, field splitting, decoding, parsing)
  sources/    readers for tables, topics, landed files and agent events
  operators/  DataFrame-to-DataFrame steps (parse, clean, count, join, audit)
  sinks/      counter stores, cell stores, snapshots, console, JDBC, topics
  streaming/  Structured Streaming jobs built from the operators
  plans/      ready-made jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
