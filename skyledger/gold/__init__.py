"""The gold layer: aggregate tables, each defined by one SQL file."""
