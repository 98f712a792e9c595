"""Test data builders and sequential reference implementations of the library's parallel computations."""
