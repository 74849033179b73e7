"""Structured Streaming jobs whose results do not depend on arrival order, batch size or restarts.

Meter records can arrive months late or with incorrect timestamps, so these jobs use no watermark:
one pickup dated 2041 would advance it past every valid window. Instead, state is stored in tables
partitioned by date or month. Each batch reads only the partitions it affects and is committed
exactly once.
"""
