"""Turn messy shipment exports into trusted delivery-performance tables with PySpark."""

__version__ = "0.1.0"
