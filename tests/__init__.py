"""Tests for the jazida library."""
