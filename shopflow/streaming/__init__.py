"""Long-running jobs on Structured Streaming.

Every job takes its input as a streaming DataFrame (from a message broker or
from files landing in a folder), a checkpoint location and a trigger, and
writes through a sink that resumes from the checkpoint after a stop: file
sinks and the versioned keyed tables are exactly-once, the Kafka sink
at-least-once.
"""
