"""examflow: assessment scoring, data-quality and crash ETL jobs written as Spark DataFrame plans.

The package turns raw test-session exports, UI event logs, rosters, codebooks, rater marks,
audio uploads and a traffic-crash extract into checked, analysis-ready tables. Every job is a
chain of DataFrame transformations, so Catalyst plans it and Spark runs it across a cluster.

Layout:
    sources/    declared-schema readers for tables, files and web pages
    sinks/      idempotent writers: partitioned files, keyed merges, incremental extracts
    functions/  Column helpers (text, time, JSON) and the few small per-row Python helpers
    operators/  generic DataFrame operators (cleaning, reshaping, skew-safe windows, quality rules)
    plans/      the assessment, roster, event, recording, crash and check jobs
    streaming/  Structured Streaming jobs over the event log and session exports
"""

__version__ = "0.1.0"
