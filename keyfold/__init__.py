"""keyfold: turn keyed change logs into current wide records with Spark.

Three feeds (emails, phones, names) arrive as keyed, compacted change logs.
The library keeps one up-to-date profile per person from them, either by
reducing each log to a latest-value table and full-outer-joining the tables
(the *join* strategy) or by merging the logs and folding every record into
the person's profile (the *fold* strategy).  Around that core it ingests raw
JSON requests, decodes and encodes framed binary broker records, compacts
logs, builds change histories, and runs the same work as Structured
Streaming jobs.

Layout:
    keyfold.model       log schemas, profile fields and slot presets
    keyfold.functions   column expressions (blank checks, reasons, diffs, JSON)
    keyfold.sources     reading and writing logs, requests and wire frames
    keyfold.operators   DataFrame operators (latest-by-key, fold, joins, scans)
    keyfold.plans       end-to-end batch jobs, one function per query
    keyfold.streaming   Structured Streaming versions of the jobs
    keyfold.jobs        command-line runner that writes each job's tables
    keyfold.session     checkpoint and scratch folders, shipping code to workers
"""

__version__ = "0.1.0"
