"""Tests for the sentimill library."""
