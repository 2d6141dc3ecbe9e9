"""vigia: data preparation, reconciliation and access-audit monitoring on Spark.

Modules:
  functions  column expressions (ids, names, strict dates, report labels)
  sources    readers for tables, landing files, workbooks and databases
  operators  DataFrame operators (prepare, joins, aggregates, windows, sinks, checks)
  plans      the access-audit building blocks (log, watch-list, gold, alerts)
  streaming  incremental landing ingest and continuous hit detection
  jobs       packaged jobs over a folder of tables, one per audit question
"""

__version__ = "0.1.0"
