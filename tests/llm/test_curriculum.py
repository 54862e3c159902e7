"""Test that sources are mixed into the training stream according to their schedules."""

import random

import numpy as np
import pytest

from changefold.llm.curriculum import allocate_capped_shares

SCHEDULES = {"rising": [0, 2], "falling": [2, 1, 0], "unused": [0], None: [1]}


def schedule_by_source(rank, source):
    return SCHEDULES[source]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert allocate_capped_shares(
        100, np.array([2.0, 1, 1]), np.array([10.0, 30, 99])
    ).tolist() == [10, 30, 60]
    assert allocate_capped_shares(
        100, np.array([1.0, 0]), np.array([10.0, 500])
    ).tolist() == [10, 0]
