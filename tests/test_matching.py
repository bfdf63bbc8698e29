"""Tests for customer entity resolution. All personal data here is synthetic."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest

from tests.builders import customer, line
from tests.comparison import to_sorted_rows
from tillhouse.plans.analytics.identity import (
    MAX_ACCOUNTS_PER_VALUE,
    customer_identity_groups,
)
from tillhouse.plans.models.matching import customer_fuzzy_match, match_accounts

pytestmark = pytest.mark.usefixtures("side_by_side")


def person(key, first_name, last_name, birth_date=(1970, 3, 14)) -> dict:
    return customer(
        key,
        first_name,
        last_name,
        **dict(zip(("c_birth_year", "c_birth_month", "c_birth_day"), birth_date)),
    )


def collect_clusters(df, cluster_col: str) -> list[list[int]]:
    return sorted(
        df.toArrow().to_pandas().groupby(cluster_col).c_customer_sk.apply(sorted)
    )


def collect_matched_pairs(df, cluster_col: str) -> set[tuple[int, int]]:
    return {
        pair
        for cluster in collect_clusters(df, cluster_col)
        for pair in combinations(cluster, 2)
    }


def test_fuzzy_match_tolerates_typos_without_linking_different_people(spark, make_raw):
    long_name = "ab" * 400
    duplicate_accounts = [
        person(1, "Marisol", "Okonkwo"),
        person(1, "Marisol", "Okonkwo"),
        person(2, " MARISOL", "O'Konkwo"),
        person(3, "Marsol", "Okonkwo"),
        person(4, "Marisol", "Oknokwo"),
        person(5, "Marisol", "Okonkwa"),
        person(6, "Marisol", "Okonkwo", (1970, 14, 3)),
        person(7, None, "Okonkwo"),
    ]
    other_accounts = [
        person(10, "Marisol", "Okonkwo", (1971, 3, 14)),
        person(11, "Tim", "Vance"),
        person(12, "Tom", "Vance"),
        person(13, "UNKNOWN", "Vance"),
        person(14, "Marisol", None),
        person(15, "", ""),
        person(16, "", ""),
        person(None, "Marisol", "Okonkwo"),
        person(20, "Ada", f"{long_name}xyz"),
        person(21, "Ada", f"{long_name}xz"),
        person(22, "Ada", f"{long_name}uvw"),
    ]
    matches_df = customer_fuzzy_match(
        spark, make_raw(customer=duplicate_accounts + other_accounts).location
    )
    assert collect_clusters(matches_df, "person_key") == [
        [1, 2, 3, 4, 5, 6, 7],
        [20, 21],
    ]
    assert set(to_sorted_rows(matches_df, "person_key", "account_count")) == {
        (1, 7),
        (20, 2),
    }


def test_fuzzy_match_tolerates_typos_in_short_names_both_names_and_birth_dates(
    spark, make_raw
):
    pairs = [
        [("John", "Hartmann", (1961, 5, 2)), ("Jhon", "Hartmann", (1961, 5, 2))],
        [("Beatrice", "Wong"), ("Beatrice", "Wnog")],
        [("Ann", "Lindqvist", (1955, 8, 30)), ("Anne", "Lindqvist", (1955, 8, 30))],
        [("Theodore", "Okonkwo"), ("Theodor", "Okonkwa")],
        [
            ("Imogen", "Castellanos", (1980, 6, 17)),
            ("Imogen", "Castellanos", (1980, 6, 18)),
        ],
        [("Ravi", "Szabo", (1967, 1, 9)), ("Ravi", "Szabo", (1976, 1, 9))],
    ]
    non_matches = [
        ("Greta", "Hartmann", (1961, 5, 2)),
        ("Imogen", "Castellanos", (1954, 6, 17)),
    ]
    accounts = [
        person(key, *details)
        for key, details in enumerate(sum(pairs, []) + non_matches)
    ]
    matches_df = customer_fuzzy_match(spark, make_raw(customer=accounts).location)
    assert collect_clusters(matches_df, "person_key") == [
        [2 * n, 2 * n + 1] for n in range(len(pairs))
    ]


def test_splitting_oversized_block_preserves_matches(make_raw):
    rng = Random(1)
    names = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(400)]
    accounts = [
        person(key, name, "Marsh")
        for key, name in enumerate(names[:100] + [name[1:] for name in names[:20]])
    ]
    accounts += [
        person(200 + key, name, name[::-1], (1900 + key, 1, 1))
        for key, name in enumerate(names[100:])
    ]
    customers_df = make_raw(customer=accounts).customers
    for block_size in (8, 1000):
        assert collect_matched_pairs(
            match_accounts(customers_df, block_size), "person_key"
        ) == {(n, 100 + n) for n in range(20)}


def test_fuzzy_match_finds_all_injected_duplicates_with_high_precision(spark, make_raw):
    rng = Random(0)
    names = [
        "".join(rng.choices(ascii_lowercase, k=rng.randrange(5, 10))) for _ in range(40)
    ]

    def inject_typo(name: str) -> str:
        pos = rng.randrange(len(name) - 1)
        letter = rng.choice(ascii_lowercase)
        a, b = name[pos : pos + 2]
        return (
            name[:pos]
            + rng.choice([b, b + a, letter + b, letter + a + b])
            + name[pos + 2 :]
        )

    people = [
        (
            *rng.sample(names, 2),
            (rng.randrange(1950, 2000), rng.randint(1, 12), rng.randint(1, 28)),
        )
        for _ in range(3000)
    ]
    accounts = [person(key, *details) for key, details in enumerate(people)]
    for key, (first_name, last_name, birth_date) in enumerate(people[:500], 3000):
        accounts.append(person(key, first_name, inject_typo(last_name), birth_date))

    matched_pairs = collect_matched_pairs(
        customer_fuzzy_match(spark, make_raw(customer=accounts).location), "person_key"
    )
    expected_pairs = {(n, n + 3000) for n in range(500)}
    assert expected_pairs <= matched_pairs
    assert len(expected_pairs) / len(matched_pairs) >= 0.99


def test_fuzzy_match_finds_most_pairs_linked_by_email_or_login(spark, data_dir):
    location = str(data_dir / "sf0.1")
    linked_pairs = collect_matched_pairs(
        customer_identity_groups(spark, location), "group_key"
    )
    assert (
        len(
            linked_pairs
            & collect_matched_pairs(customer_fuzzy_match(spark, location), "person_key")
        )
        >= 0.9 * len(linked_pairs)
        > 0
    )


def test_empty_customer_table_returns_no_matches(spark, locations):
    assert customer_fuzzy_match(spark, locations["empty"]).isEmpty()


def test_shared_email_links_accounts_unless_account_limit_is_exceeded(spark, make_raw):
    linked_keys = range(MAX_ACCOUNTS_PER_VALUE)
    unrelated_keys = range(100, 101 + MAX_ACCOUNTS_PER_VALUE)
    accounts = [
        customer(key, c_email_address=" Home@example.org") for key in (*linked_keys, 0)
    ]
    accounts += [
        customer(key, c_email_address="none@example.org") for key in unrelated_keys
    ]
    accounts += [
        customer(3, c_login="robin"),
        customer(50, c_login="ROBIN "),
        customer(51, c_login="home@example.org"),
    ]
    raw = make_raw(
        customer=accounts,
        store_sales=[line(1, customer=0, quantity=2), line(2, customer=50, quantity=3)],
    )

    groups_df = customer_identity_groups(spark, raw.location)
    assert collect_clusters(groups_df, "group_key") == [
        [*linked_keys, 50],
        [51],
        *([key] for key in unrelated_keys),
    ]
    assert set(to_sorted_rows(groups_df, "group_size", "group_quantity")) == {
        (MAX_ACCOUNTS_PER_VALUE + 1, 5),
        (1, 0),
    }
