"""Idempotent batch jobs that keep a store up to date. Each is safe to rerun after an interruption at any point."""
