"""Lakehouse load and maintenance jobs. All are safe to rerun after an interruption."""
