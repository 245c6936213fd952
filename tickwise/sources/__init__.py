"""Sources: batch table reads, landed provider responses, the message log
as a stream."""
