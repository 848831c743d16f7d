"""Continuous loads built on Structured Streaming.

Late events are never dropped, so watermarks cannot evict state that grows over time. That state is
stored in warehouse tables partitioned by date, and each micro-batch reads only the dates it
affects. Spark's state store holds only state that scales with the number of users.
"""
