"""Tests for litigant entity resolution. All names are fictional."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations, product

import pytest

from docketmill.operators import typos
from docketmill.operators.components import connected_components
from docketmill.operators.identities import litigant_profiles, resolve_litigants
from docketmill.operators.similarity import find_similar_pairs
from docketmill.plans import litigants
from docketmill.schemas import CASES, OUTCOMES, PARTIES
from tests.datasets import write_dataset
from tests.helpers import (
    assert_rows,
    cases,
    listed,
    outcomes,
    parties,
    get_physical_plan,
    records,
    table,
)


def groups(pairs) -> set[frozenset]:
    members_by_group = defaultdict(set)
    for member, group in pairs:
        members_by_group[group].add(member)
    return set(map(frozenset, members_by_group.values()))


def test_connected_components_handles_long_chain_star_and_disjoint_pairs(no_broadcast):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    disjoint_pairs = list(zip(nodes[900:950], nodes[950:]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *disjoint_pairs,
        *disjoint_pairs,
        (5, 5),
    ]
    random.Random(2).shuffle(edges)
    components_df = connected_components(
        table(edges, a="bigint", b="bigint"), edges_in_memory=100
    )
    assert groups(listed(components_df)) == set(
        map(frozenset, [chain, star, *disjoint_pairs])
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(("max_edits", "pairs_per_row"), [(1, 1), (2, 3), (2, 1000)])
def test_similar_pairs_match_brute_force_comparison(max_edits, pairs_per_row):
    rng = random.Random(max_edits)

    def generate_word() -> str:
        return "".join(rng.choices("abé😀", k=rng.randrange(5)))

    names = sorted(
        {
            rng.choice(["{}", "{} holdings", "zorn {} co", "zorn{}"]).format(
                generate_word()
            )
            for _ in range(350)
        }
    )
    expected = [
        (*pair, distance)
        for pair in combinations(names, 2)
        if (distance := edit_distance(*pair)) <= max_edits
    ]
    assert_rows(
        find_similar_pairs(table(zip(names), name="string"), max_edits, pairs_per_row),
        "*",
        *expected,
    )


def test_resolution_merges_typos_and_initials_but_not_namesakes():
    expected_clusters = [
        [
            (1, "Zorn Holdings, Inc."),
            (2, "ZÖRN  HOLDINGS INC"),
            (2, "Zorn Holdings Inc. et al."),
            (1, "Zorn Holdngs Inc."),
        ],
        [(1, "Weavers Local 41"), (2, "Weavers Local 41")],
        [(1, "Weavers Local 47")],
        [(1, "Bank of Velmora")] * 30,
        [(2, "Bank of Jelmora")] * 4,
        [
            (1, "Ysolde Q. Varnhagen"),
            (3, "Ysolde Varnhagen"),
            (2, "Ysolde Q Varnhagen"),
        ],
        [(1, "Tamsin R. Quillfeather")],
        [(2, "Tamsin Quillfeather")],
        [(1, "Piet A. Okonedo")],
        [(1, "Piet B. Okonedo")],
        [(1, "Piet Okonedo")],
        [(1, "Ann Lee"), (3, "ann lee")],
        [(2, "Ann Lee")],
        *([(1, name)] for name in ("Ann Roe", "Ann Poe", "Bo Lee", "Cy Lee")),
    ]
    mentions = [
        (entity_id, *mention)
        for entity_id, cluster in enumerate(expected_clusters)
        for mention in cluster
    ]
    rows = [
        (party_id, case_id, name, "company" if entity_id < 5 else "person")
        for party_id, (entity_id, case_id, name) in enumerate(mentions)
    ]
    resolved_df = resolve_litigants(
        parties(
            "party_id case_id name party_type",
            *rows,
            rows[0],
            (98, 1, " ", "person"),
            (99, None, None, None),
        ),
        cases("case_id court_slug", (1, "dcd"), (2, "okd"), (3, "dcd")),
    )
    actual = listed(resolved_df, "party_id litigant_id")
    assert len(actual) == len(rows) + 2
    assert groups(row for row in actual if row[1]) == groups(
        (n, mention[0]) for n, mention in enumerate(mentions)
    )


def test_profile_aggregates_cases_across_name_variants(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        cases=records(CASES, "case_id court_slug", (1, "dcd"), (2, "okd"), (3, "dcd")),
        outcomes=records(
            OUTCOMES,
            "case_id outcome win_bool",
            (1, "winner", True),
            (2, "settled", None),
        ),
        parties=records(
            PARTIES,
            "party_id case_id name role",
            (1, 1, "Zorn Holdings, Inc.", "defendant"),
            (2, 1, "ZORN HOLDINGS INC", "Defendant"),
            (3, 2, "Zorn Holdngs Inc.", "defendant"),
            (4, 3, "Zorn Holdings Inc.", "plaintiff"),
            (5, 99, "Zorn Holdings Inc.", "plaintiff"),
            (6, 1, "Ann Lee", "plaintiff"),
            (7, 2, "Bo Roe", None),
            (8, 1, None, "plaintiff"),
        ),
    )
    assert_rows(
        litigants.litigant_profiles(spark, data_dir),
        "litigant n_cases n_courts as_plaintiff as_defendant decided prevailed",
        ("zorn holdings inc", 3, 2, 1, 2, 2, 1),
        ("ann lee", 1, 1, 1, 0, 1, 1),
        ("bo roe", 1, 1, 0, 0, 0, 0),
    )


def identities(mentions: list[tuple], courts: int = 1) -> list[str]:
    """Return the litigant ID for each ``(case_id, name, party_type)``, assigning courts by ``case_id % courts``."""
    cases_df = cases(
        "case_id court_slug",
        *{(case_id, f"c{case_id % courts}") for case_id, *_ in mentions},
    )
    parties_df = parties(
        "party_id case_id name party_type",
        *((n, *mention) for n, mention in enumerate(mentions)),
    )
    return listed(
        resolve_litigants(parties_df, cases_df).orderBy("party_id"), "litigant_id"
    )


def test_resolution_matches_short_names_transpositions_and_inverted_names_but_not_relatives():
    expected_clusters = [
        [*[(1, "Acme Inc", "company")] * 40, (2, "Acmee Inc", "company")],
        [(1, "Joan Peterson", "person"), (2, "Joan Peterson", "person")],
        [(1, "John Peterson", "person")],
        [
            (3, name, "person")
            for name in ["Maria Gonzalez"] * 2
            + ["Maria Gonzalze", "M. Gonzalez", "Gonzalez, Maria"]
        ],
        [(4, "Mateo Gonzalez", "person"), (4, "Gonzalez, M.", None)],
        [(5, "M Gonzalez", "person")],
        [(6, "Karl Lindner", "person")] * 60,
        *(
            [(6, name, "person")]
            for name in ("Karl Linder", "Eva Linder", "Tom Linder", "Linder, Jr.")
        ),
    ]
    true_labels = [
        entity_id
        for entity_id, cluster in enumerate(expected_clusters)
        for _ in cluster
    ]
    assert groups(enumerate(identities(sum(expected_clusters, [])))) == groups(
        enumerate(true_labels)
    )


def test_resolution_meets_precision_and_recall_targets_on_synthetic_data():
    rng = random.Random(1)
    true_labels = []
    mentions = []

    def generate_word(num_syllables: int) -> str:
        return "".join(
            rng.choice("bdgklmnprstv") + rng.choice("aeiou")
            for _ in range(num_syllables)
        ).title()

    def generate_name_variant(given: str, family: str) -> str:
        pos = rng.randrange(1, len(family) - 1)
        char, next_char = family[pos : pos + 2]
        typo = rng.choice(
            [
                next_char,
                next_char + char,
                "x" + next_char,
                family[pos - 1] + char + next_char,
            ]
        )
        variants = [
            f"{given} {family}",
            f"{given} {family[:pos]}{typo}{family[pos + 2:]}",
            f"{family}, {given}",
        ]
        return rng.choices([*variants, f"{given[0]}. {family}"], [85, 5, 5, 5])[0]

    given_names = [generate_word(2) for _ in range(150)]
    family_names = [generate_word(rng.choice([3, 4])) for _ in range(1200)]
    for person_id in range(2000):
        name = (rng.choice(given_names), rng.choice(family_names))
        court = rng.randrange(20)
        for _ in range(rng.choice([1, 1, 2, 3, 6])):
            true_labels.append(person_id)
            mentions.append(
                (
                    20 * rng.randrange(100) + court,
                    generate_name_variant(*name),
                    "person",
                )
            )
    predicted_pairs, true_pairs = (
        {
            pair
            for group in groups(enumerate(labels))
            for pair in combinations(sorted(group), 2)
        }
        for labels in (identities(mentions, courts=20), true_labels)
    )
    print(
        f"Pairwise precision {len(predicted_pairs & true_pairs) / len(predicted_pairs):.3f}, recall {len(predicted_pairs & true_pairs) / len(true_pairs):.3f}"
    )
    assert len(predicted_pairs & true_pairs) >= 0.99 * len(predicted_pairs) and len(
        predicted_pairs & true_pairs
    ) >= 0.95 * len(true_pairs)


def test_profiles_include_litigant_ids_without_shuffling_them(no_broadcast):
    cases_df = cases("case_id court_slug", (1, "dcd"), (2, "okd"))
    named_parties = [
        (1, 1, "Zorn Inc.", "company"),
        (2, 2, "ZORN INC", "company"),
        (3, 1, "Ann Lee", "person"),
    ]
    parties_df = parties(
        "party_id case_id name party_type",
        *named_parties,
        (4, 1, "A. Lee", "person"),
        (5, 1, None, None),
    )
    resolved_df = resolve_litigants(parties_df, cases_df)
    profiles_df = litigant_profiles(resolved_df, cases_df, outcomes("case_id"))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(litigant",
                plan := get_physical_plan(profiles_df),
            )
        )
        == 1
    )
    assert "litigant_id" not in plan.partition("Exchange")[2]
    id_by_name = dict(listed(resolved_df, "litigant litigant_id"))
    assert_rows(
        profiles_df,
        "litigant_id n_cases n_courts",
        (id_by_name["zorn inc"], 2, 2),
        (id_by_name["ann lee"], 1, 1),
    )


def test_single_edit_pairs_are_found_at_every_position(spark):
    words = {
        "".join(chars)
        for length in range(1, 9)
        for chars in product("aé", repeat=length)
    }
    expected = set()
    for word in words:
        for pos, char in enumerate(word):
            prefix, suffix = word[:pos], word[pos + 1 :]
            edits = [
                (prefix + suffix, False),
                (prefix + suffix[:1] + char + suffix[1:], False),
            ]
            for variant, is_substitution in edits + [
                (prefix + new_char + suffix, True) for new_char in "aé"
            ]:
                if variant and variant != word:
                    expected |= {
                        (word, variant, is_substitution),
                        (variant, word, is_substitution),
                    }
    spellings_df = table(zip(words), spelling="string")
    word_by_hash = dict(
        listed(spellings_df.selectExpr("xxhash64(spelling)", "spelling"))
    )
    actual = [
        (word_by_hash[left], word_by_hash[right], is_substitution)
        for left, right, is_substitution in listed(
            typos._find_single_edit_pairs(spellings_df)
        )
    ]
    assert sorted(actual) == sorted(expected)


def test_dissimilar_names_generate_no_deletion_variants(spark):
    rng = random.Random(0)
    names = {"".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 18)) for _ in range(500)}
    assert (
        typos._generate_deletion_variants(table(zip(names), spelling="string")).count()
        == 0
    )
