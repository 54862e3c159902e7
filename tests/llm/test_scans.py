"""Tests for PII and secret scanning. All addresses, numbers and credentials are synthetic."""

import random
import string
from pathlib import Path

import pytest

from changefold.llm.personal_data import find_personal_data
from changefold.llm.secret_scan import TokenEfficiencyTest, SecretScanner, find_secrets
from changefold.llm.tables import BYTE_RANKS
from changefold.llm.vocabularies import vocabulary_path

FAKE_SECRET_KEY = "q7Zx9KpW2mVt4RbN8cYj3HdL6sFg"


@pytest.fixture(scope="module")
def efficiency_test():
    return TokenEfficiencyTest(vocabulary_path(BYTE_RANKS))


def generate_random_texts(fragments, count=600):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_scanner_flags_random_keys_by_token_efficiency_and_ignores_names_and_digests(
    efficiency_test,
):
    scanner = SecretScanner(
        Path(efficiency_test.ranks_path).read_text(), efficiency_test
    )
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64)))
        for alphabet in alphabets * 100
    ]
    assert sum(
        scanner.scan(f"é {key}.") == [("random", 2, 2 + len(key))] for key in keys
    ) >= 0.98 * len(keys)
    non_secrets = [
        "AbstractSingletonProxyFactoryBean MAX_RETRY_COUNT_PER_HOST_2 docs/Guides/gettingStarted/index",
        "Donaudampfschifffahrtsgesellschaft 123e4567-e89b-12d3-a456-426614174000 2024-01-02T03-04-05Z-0001",
        f"D41D8CD98F00B204E9800998ECF8427E sha256-{FAKE_SECRET_KEY} ETag: '{FAKE_SECRET_KEY}' 01ARZ3NDEKTSV4RRFFQ69G5FAV",
    ]
    assert list(map(scanner.scan, non_secrets)) == [[]] * len(non_secrets)
    assert scanner.scan(f"token={FAKE_SECRET_KEY}") == [("assign", 0, 34)]
