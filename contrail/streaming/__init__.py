"""Incremental versions of the batch jobs on Structured Streaming.

After a stop, every job resumes from its checkpoint. Spark keeps the running aggregates in its state store and
each trigger appends what they came to; ingested rows go through Spark's file sink (exactly once through its
commit log).
"""
