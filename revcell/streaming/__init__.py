"""Structured Streaming versions of the loads and monitors.  Each job reads
the daily tables as file streams, keeps its progress and state in a
checkpoint folder under the shared folder (so a restart resumes without
loss or repeats), and writes to a table the batch jobs can read."""
