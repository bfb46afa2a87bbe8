"""Shared test utilities: fixtures, input builders and brute-force reference implementations."""
