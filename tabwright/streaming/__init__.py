"""Streaming jobs that process files as they arrive and update their results incrementally.

Each job stores its checkpoint alongside its output. When restarted with the same ``output_dir``, it
resumes without losing or duplicating rows. Duplicates and late data can arrive at any time, so
there are no watermarks: all previously seen IDs remain in the state store.
"""
