"""Analyses built on the warehouse: draw fairness, sales and prizes, geography and similarity.

Draws are independent. These analyses describe and validate the data; they do not predict balls.
"""
