"""Tests for lendmart."""
