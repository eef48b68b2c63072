"""Test suite for reeltally."""

import pytest

pytest.register_assert_rewrite("tests.support")
