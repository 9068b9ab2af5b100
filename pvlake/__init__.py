"""Page-view traffic analytics on Spark.

Raw tab-separated collector lines are parsed into a typed page-view table
(in batch or from a message topic with Structured Streaming), kept in a
lake partitioned by view date, and summarised by reports on domains,
locations, referrers, visitors, sessions and devices.

Layout:
    functions  column expressions: lenient parsing, time parts, referrers
    operators  reusable DataFrame operators: top-k, sessions, graphs
    sources    readers and writers: tables, text logs, lake, topic, CSV
    plans      the reports, as DataFrame -> DataFrame functions
    streaming  streaming ingest and continuously updated reports
    jobs       entry points taking a session and paths
"""
