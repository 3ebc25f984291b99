"""Loads and monitors implemented as Structured Streaming queries over file sources.

None of them uses a watermark. Orders can ship and changes can be delivered arbitrarily late, and
both must still be loaded.
"""
