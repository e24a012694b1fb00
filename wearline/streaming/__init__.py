"""Structured Streaming jobs.

Each job processes all available data and stops. It keeps its checkpoint and tables in one folder,
so the next run, scheduled or after a crash, resumes without losing or duplicating output.
"""
