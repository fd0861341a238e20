"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can be weeks late and must still be billed, so no job has a watermark. State that grows with the data is
therefore kept in partitioned tables rather than in Spark's state store. Each micro-batch scans only the affected
partitions, shuffles only the stored rows matching its keys, and writes only the changed rows.
"""
