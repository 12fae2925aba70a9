"""Structured Streaming versions of the batch jobs.

Each job takes a warehouse and a streaming DataFrame and returns the started query. By default, a
query processes the available data and stops. Pass a trigger interval as `every`, such as
"1 minute", to keep it running. Restarting on the same warehouse resumes from the checkpoint.
No watermarks are used, so rows are never dropped for arriving late.
"""
