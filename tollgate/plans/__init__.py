"""Jobs of ``(spark, folder)``: read the tables in ``folder`` and return one DataFrame.

Each job is a named query of the audit workload.  Jobs that write (the request log, the
star, exports, streams) write under the session's checkpoint folder and return what they
wrote, read back.
"""
