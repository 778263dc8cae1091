"""Tests for the forkprint library."""
