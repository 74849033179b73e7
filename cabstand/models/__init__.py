"""Fare, duration, tip and demand models, zone and trip clustering, and anomaly scoring.

Models are fitted without sampling. Trips are aggregated into sums or weighted grid cells in a
single pass, and any iterative fitting runs on those aggregates.
"""
