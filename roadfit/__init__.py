"""roadfit: data-fitness assessment of located event tables on Spark.

The library answers one question at cluster scale: can a large, convenient table of
located events (road crashes) answer a local question, judged against independent
benchmark sources?  It is organised as

* ``roadfit.functions``  column expressions (text keys, rounding, time parsing, projection)
* ``roadfit.sources``    readers and writers (CSV, GeoJSON, landed API pages, WKT, ZIP, Parquet)
* ``roadfit.operators``  DataFrame -> DataFrame operators (conform, geometry, spatial joins,
                         summaries, audits)
* ``roadfit.plans``      the study jobs, each a function of ``(spark, source_dir)`` that reads
                         the named tables below ``source_dir`` and returns a DataFrame
* ``roadfit.streaming``  incremental landing of API pages with Structured Streaming
"""

__version__ = "0.1.0"
