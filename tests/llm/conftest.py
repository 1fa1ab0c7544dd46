"""Small rows with odd cases that several tests use. All texts are made up."""

import pytest

ODD = [
    (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "One two"),
    (6, "alpha beta gamma delta epsilon zeta eta theta iota kappa"),
    (7, "Alpha  beta gamma delta epsilon zeta eta theta iota kappa"),
    (8, "alpha beta gamma delta epsilon zeta eta theta iota lambda"),
    (9, "Été   naïve \U0001f600 a b\x85c\n\nline\r\nline"),
    (10, "word " * 50_000),
    (11, "alpha beta gamma delta epsilon zeta eta theta iota kappa"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, with extra columns named like internal ones."""
    rows = [(i, t, None if i % 3 else f"s{i % 2}", i, "x", "y")
            for i, t in ODD]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, bits int, "
              "node string, size string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
