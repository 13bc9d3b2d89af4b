"""Typed scans of the warehouse tables and snapshot persistence."""
