"""Readers and writers: stored tables, file streams, the message envelope, Avro."""
