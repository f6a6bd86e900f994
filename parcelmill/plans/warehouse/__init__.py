"""Build a validated star schema (Gold) and its reports from Silver."""
