"""Tests for the farehouse library."""
