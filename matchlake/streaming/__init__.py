"""Structured Streaming jobs that incrementally update tables as pages and documents arrive.

No job uses a watermark, so late data is never dropped and results are independent of arrival
order and batch size. Rerunning a job with the same ``out_dir`` resumes it from its checkpoint.
"""
