"""Shipment jobs composed from the operators.

In each package, `queries` contains the entry points, which take a SparkSession and a data
directory. The other modules operate on caller-supplied DataFrames and paths.
"""
