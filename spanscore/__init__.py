"""spanscore: entity-extraction evaluation pipelines as Spark DataFrame jobs.

The library turns annotated sentences into prompts and chat-format training
tables, runs a caller-supplied model over a DataFrame in Arrow batches,
cleans free-text model answers into entity arrays, fits light extractors on
Spark, and scores and compares runs by set precision and recall.

Subpackages:

* ``sources``   - declared schemas, table readers, catalog sinks, delimited
                  import and JSON-lines export.
* ``functions`` - column expressions: response cleaners, entity sets, scores.
* ``operators`` - DataFrame -> DataFrame jobs over the raw tables.
* ``plans``     - end-to-end jobs that read a folder of tables and return
                  the result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
