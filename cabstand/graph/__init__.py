"""Graph algorithms with zones as nodes and routes as edges.

Trips are scanned once and aggregated into edges. Each subsequent iteration is a join and an
aggregation over the edges, with state checkpointed to shared scratch storage every few iterations.
"""
