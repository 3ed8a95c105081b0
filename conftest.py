"""Makes the shared fixtures and assertion helpers available to all tests."""

pytest_plugins = ["tests.support.tables", "tests.support.fixtures"]
