"""Spark jobs for the call log of a DMR (digital mobile radio) network.

The package decodes captured call-feed responses into a de-duplicated call table,
keeps a version history of the radio-ID registry, answers questions about
talkgroups, radios and repeaters, and exports contact lists for radios.

Layout:

* ``sources``    typed readers for the stored tables and the feed captures
* ``functions``  column expressions: talkgroup names, IDs, numbers, call times, text formats
* ``operators``  DataFrame-to-DataFrame steps: frame decoding, registry cleaning, views
* ``plans``      the named jobs, each a function of ``(spark, root, ...)``
* ``streaming``  Structured Streaming versions of ingest and of the running aggregates
* ``sinks``      single-file exports, atomic folder publishing, write-once folders, JSON rows
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks"]
