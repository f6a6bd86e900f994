"""Shipment failure analytics by reason, location, time period and carrier."""
