"""Structured Streaming jobs that update results incrementally as data arrives.

No job uses a watermark, because reviews can arrive months late and must still be counted.
"""
