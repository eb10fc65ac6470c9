"""Structured Streaming versions of the loads: landed files in, ledger tables out, per micro-batch."""
