"""Streaming monitors that incrementally update parts of a diagnosis as data arrives.

No monitor uses a watermark, so late rows are always counted. Results do not depend on arrival
order, batch boundaries or restarts.
"""
