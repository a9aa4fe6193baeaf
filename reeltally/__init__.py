"""Spark jobs that track and report on the history of videos ("reels") across channels."""

__version__ = "0.1.0"
