"""Compare city name suggestions with a brute-force edit distance search over all places."""

import random
from collections import Counter
from functools import cache
from os.path import commonprefix

from isotherm.operators.spelling import suggest_city_names
from isotherm.queries import lookups as queries
from tests.builders import make_df, lookup, place, read_rows
from tests.sql_comparison import assert_same_rows


@cache
def _is_within_edit_distance(one: str, other: str, edits: int) -> bool:
    if one == other or edits == 0 or abs(len(one) - len(other)) > edits:
        return one == other
    prefix_len = len(commonprefix([one, other]))
    return any(
        _is_within_edit_distance(
            one[prefix_len + a :], other[prefix_len + b :], edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _expected_suggestions(lookups: list[dict], places: list[dict]) -> list[tuple]:
    name_counts = Counter(
        (row["city_text"] or "").strip(" ").lower()
        for row in lookups
        if row["choice"] == "1"
    )
    candidates = sorted(
        (row["place_id"], row["place_name"])
        for row in places
        if row["place_name"].strip(" ")
    )

    def find_best_match(name: str) -> tuple:
        matches = (
            (*candidate, edits)
            for edits in range(3)
            for candidate in candidates
            if _is_within_edit_distance(name, candidate[1].strip(" ").lower(), edits)
        )
        return next(matches, (None, None, None))

    return [
        (name, count, *find_best_match(name))
        for name, count in name_counts.items()
        if name
    ]


def _misspell(rng: random.Random, name: str, alphabet: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.choice(
            [0, len(name), rng.randint(0, len(name)), rng.randint(0, len(name))]
        )
        name = (
            name[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + name[position + rng.randint(0, 1) :]
        )
    return name


def _assert_suggestions_match(
    spark, rng: random.Random, names: list[str], alphabet: str, typed: int
) -> None:
    places = [
        place(place_id, name)
        for place_id, name in zip(rng.sample(range(10_000), len(names)), names)
    ]
    lookups = [
        lookup(request_id, _misspell(rng, rng.choice(names), alphabet))
        for request_id in range(typed)
    ]
    suggestions_df = suggest_city_names(
        make_df(spark, "lookup_requests", lookups), make_df(spark, "places", places)
    )
    assert_same_rows(suggestions_df.collect(), _expected_suggestions(lookups, places))


def test_lookup_suggestions_match_brute_force(spark, data_dir):
    expected = _expected_suggestions(
        read_rows(data_dir, "lookup_requests"), read_rows(data_dir, "places")
    )
    assert_same_rows(queries.suggest_city_names(spark, data_dir).collect(), expected)


def test_suggestions_for_varied_name_lengths_with_many_near_matches(spark):
    rng, alphabet = random.Random(3), "abÉ🌦"
    lengths = [*range(1, 10)] * 15 + [*range(28, 38)] * 4 + [200, 3000]
    _assert_suggestions_match(
        spark,
        rng,
        ["".join(rng.choices(alphabet, k=length)) for length in lengths],
        alphabet,
        typed=900,
    )


def test_suggestions_for_many_names_with_long_common_suffix(spark):
    rng, alphabet = random.Random(4), "abcdefg"
    names = [
        "".join(rng.choices(alphabet, k=6)) + " upon the long winding river"
        for _ in range(700)
    ]
    _assert_suggestions_match(spark, rng, names, alphabet, typed=120)
