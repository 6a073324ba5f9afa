"""Streaming jobs. Late rows are never dropped, and restarts neither lose nor duplicate rows.

Each job processes all available input and stops, unless it is given a trigger interval.
"""
