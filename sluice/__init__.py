"""sluice: click, ad-fraud, corpus, exam and text-stream analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` transform built from Spark SQL
expressions, so the same code runs over a batch table or a streaming source.
I/O lives in :mod:`sluice.sources`, column expressions in
:mod:`sluice.functions`, relational building blocks in :mod:`sluice.operators`,
complete jobs in :mod:`sluice.plans` and stream runners in
:mod:`sluice.streaming`.
"""

__version__ = "0.1.0"
