"""Streaming jobs that incrementally update stored tables as input files arrive.

Each job processes all available files, stops, and returns its table. When restarted with the same
`output_dir`, it resumes from its checkpoint and reads only new files, so it can be scheduled as often as needed.
"""
