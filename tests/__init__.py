"""Test suite for tablevet."""
