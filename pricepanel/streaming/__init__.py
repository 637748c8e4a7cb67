"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive years late, so none of the jobs uses a watermark. Each stores its table and
checkpoint under one folder, and resumes from that checkpoint on restart.
"""
