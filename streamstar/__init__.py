"""streamstar: a Spark-native warehouse of live game broadcasts.

Raw crawler observations of live streams are staged, cleaned and folded into a
star schema (broadcasters, games, time, streams) that answers "which
broadcasters and games draw the biggest audiences". Every step is a Spark
DataFrame plan; nothing is pulled through the Spark driver.

Packages:
    functions  column expressions (title keys, time parsing, cleaning)
    operators  reusable DataFrame operators (best row per key, upserts,
               checks, edit-distance join, versioned tables)
    sources    readers for the input tables and delivered text files
    plans      the warehouse build, enrichment, reports and diagnostics
    streaming  incremental loads driven by Structured Streaming
    jobs       one function per job, taking (spark, data_dir)
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
