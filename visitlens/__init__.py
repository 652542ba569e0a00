"""visitlens: conversion analytics for web-traffic clickstreams on Apache Spark.

The library works on two clickstream tables, visits (``ga_sessions``) and their
events (``ga_hits``), and answers three kinds of questions:

* analysis: which visits converted, how conversion varies by traffic source,
  device and location, and whether those differences are significant;
* prediction: conversion features, classifiers, hold-out evaluation and scoring
  of single-visit requests, in batch or as a stream;
* ingestion: bulk loads of CSV exports and incremental loads of JSON drop files,
  validated per file and idempotent across restarts.

Every job is expressed with DataFrames, Spark SQL, MLlib or Structured
Streaming, so it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
