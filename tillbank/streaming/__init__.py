"""Structured Streaming: consume inbox files once, load them, keep touched days reconciled."""
