"""Structured Streaming versions of the passenger jobs.

Each job takes a streaming DataFrame and an output folder, and returns the started query. The
folder also holds the checkpoint, so a job restarted with the same folder resumes without losing
or duplicating rows. Late data is always processed, regardless of the delay.

Set ``every`` to a trigger interval to keep polling instead of stopping after the available data.
"""
