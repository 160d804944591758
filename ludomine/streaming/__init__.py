"""Streaming jobs that apply the batch preprocessing and models to the feed of new and updated games.

Each job processes all available data and then stops. When rerun with the same output directory, it
resumes from its checkpoint and reuses the parameters saved on its first run.
"""
