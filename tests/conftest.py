from tests.support.fixtures import pytest_generate_tests, spark, tables

__all__ = ["pytest_generate_tests", "spark", "tables"]
