"""Tests for changefold."""

import pytest

pytest.register_assert_rewrite("tests.support")
