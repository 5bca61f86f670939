"""Test operators against brute-force references on skewed keys, high-degree nodes and long chains."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import col, inline

from sheetmill.operators import cuts, graph, ordering, sheets, similarity
from sheetmill.operators.frequent import find_frequent_values
from sheetmill.operators.prepare import prepare_tables
from sheetmill.rules import LEGACY, LOSSLESS
from tests.support.compare import assert_same_rows, make_df, collect_rows


@pytest.fixture
def keyed() -> list[tuple[str, int, int | None]]:
    """Return sorted rows skewed toward one hot key, with a long run of null values."""
    rng = random.Random(3)
    keys = rng.choices(["a", "hot", "z"], [1, 12, 1], k=500)
    return sorted(
        (key, position, None if 100 < position < 350 else rng.randrange(9))
        for position, key in enumerate(keys)
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_running_sum_and_last_non_null_over_preceding_rows(
    spark, request, keyed, sliced
):
    if sliced:
        request.getfixturevalue("cluster_sized")
    df = make_df(spark, "key string, place int, value int", reversed(keyed))
    result_df = ordering.with_running_aggregates(
        df, ["key"], ["place"], {"total": col("value")}, {"previous": col("value")}
    )
    seen, expected = defaultdict(list), []
    for key, position, value in keyed:
        expected.append(
            (key, position, value, sum(seen[key]), seen[key][-1] if seen[key] else None)
        )
        seen[key] += [] if value is None else [value]
    assert_same_rows(result_df, expected)


def test_preceding_values_span_block_boundaries(
    spark, cluster_sized, monkeypatch, keyed
):
    monkeypatch.setattr(ordering, "_BLOCK_ROWS", 7)
    df = make_df(spark, "key string, place int", keyed)
    expected = [
        (key, position, [p for k, p, _ in keyed if k == key and p < position][-5:])
        for key, position, _ in keyed
    ]
    assert_same_rows(
        ordering.with_preceding_values(df, ["key"], ["place"], "place", 5, "before"),
        expected,
    )


def run_prepare_tables(spark, sheet_keys: list[list], rules, **settings):
    source = {
        "table_name": "T",
        "source_idx": 0,
        "structure": ["Num", "a`b"],
        "index_col": "Num",
    } | settings
    rows = [
        ("T", 0, 0, sheet_idx, "s", row_idx, [key, "x", "surplus"])
        for sheet_idx, keys in enumerate(sheet_keys)
        for row_idx, key in enumerate(keys)
    ]
    return prepare_tables(
        make_df(spark, "sheet_sources", [source]),
        make_df(spark, "sheet_rows", rows),
        rules,
    )


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (LEGACY, ["1", " ", "3", "4", "Fice"]),
        (LOSSLESS, ["1", " ", "3", "Finance", "7"]),
    ],
)
def test_truncation_point_depends_on_rule_set(
    spark, cluster_sized, monkeypatch, rules, kept
):
    monkeypatch.setattr(sheets, "_BLOCK_ROWS", 2)
    keys = [
        ["", "1", " ", "3", "4"],
        ["title"],
        ["title", "Finance", "None", "total"],
        ["title", "7"],
    ]
    prepared = run_prepare_tables(spark, keys, rules, skip_row=1, last_row=4)
    assert_same_rows(
        prepared.rows().select("row_no", "fields"),
        [(n, [key, "x"]) for n, key in enumerate(kept)],
    )


def test_large_skip_row_does_not_prevent_row_bucketing(spark):
    settings_df = make_df(spark, "first_row bigint, key_pos int", [(2, 0), (10**6, 0)])
    rows_df = make_df(
        spark,
        "sheet_rows",
        [("T", 0, 0, 0, "s", row_idx, ["x"]) for row_idx in range(500)],
    )
    buckets_df = cuts._aggregate_row_buckets(
        settings_df, rows_df, LEGACY, sheets.SOURCE_KEY
    )
    assert_same_rows(buckets_df.select("band", "band_rows"), [(-1, 2), (2, 498)])


def test_unioned_sheets_are_numbered_in_source_order_and_keep_duplicates(spark):
    later_df, earlier_df = (
        make_df(spark, "sheet_rows", [("T", source_idx, 0, 0, "s", 0, ["same"])])
        for source_idx in (10, 9)
    )
    numbered_df = sheets.with_sheet_and_row_numbers(
        sheets.union_sheets(later_df, earlier_df.select(*reversed(earlier_df.columns)))
    )
    assert_same_rows(
        numbered_df.select("source_idx", "row_no", "cells"),
        [(9, 0, ["same"]), (10, 1, ["same"])],
    )


def test_prepared_table_has_configured_schema(spark):
    prepared = run_prepare_tables(spark, [["1"]], LEGACY)
    assert prepared.table("T").dtypes == [("Num", "string"), ("a`b", "string")]
    assert collect_rows(prepared.table("T")) == [("1", "x")]
    with pytest.raises(KeyError):
        prepared.table("t")


@pytest.fixture
def tangle() -> tuple[list[tuple[int, int]], list[int]]:
    """Return edges and origins for a long chain with leaves, a cycle, a star and a random subgraph, with shuffled IDs."""
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 1500)
    chain = nodes[:700]
    cycle = nodes[700:731]
    star = nodes[731:1300]
    rest = nodes[1300:]
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges += [(node, -node - 1) for node in chain[::2]]
    edges += {tuple(sorted(rng.sample(rest, 2))) for _ in range(220)}
    return edges, [
        chain[0],
        chain[100],
        cycle[3],
        cycle[9],
        star[7],
        star[8],
        *rest[:3],
    ]


def find_nearest_origins_reference(
    edges: list[tuple[int, int]], origins: list[int]
) -> dict[int, tuple[int, int]]:
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    queue = sorted(origins)
    labels = {origin: (0, origin) for origin in queue}
    for node in queue:
        unvisited = [
            neighbour for neighbour in neighbours[node] if neighbour not in labels
        ]
        labels |= dict.fromkeys(unvisited, (labels[node][0] + 1, labels[node][1]))
        queue += unvisited
    return labels


def test_connected_components(spark, tangle):
    edges, roots = tangle[0], {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in roots:
            roots |= dict.fromkeys(find_nearest_origins_reference(edges, [node]), node)
    result_df = graph.connected_components(
        make_df(spark, "src long, dst long", [*edges, edges[0], (1, 1)])
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_nearest_origins_converges_quickly_on_long_chain(spark, tangle, monkeypatch):
    edges, origins = tangle
    iterations, original_spread = [], graph._spread
    monkeypatch.setattr(
        graph, "_spread", lambda *dfs: iterations.append(1) or original_spread(*dfs)
    )
    result_df = graph.find_nearest_origins(
        make_df(spark, "src long, dst long", edges),
        make_df(spark, "node long", zip(origins)),
    )
    assert_same_rows(
        result_df,
        [
            (node, *label)
            for node, label in find_nearest_origins_reference(edges, origins).items()
        ],
    )
    assert len(iterations) < 25


def test_nearest_origins_converges_quickly_on_chain_with_parallel_paths(
    spark, monkeypatch
):
    owner_edges = [
        (company, 1000 + 2 * company + offset)
        for company in range(200)
        for offset in range(2)
    ]
    edges = [*owner_edges, *((company + 1, owner) for company, owner in owner_edges)]
    origins = [0, 1041]
    iterations, original_spread = [], graph._spread
    monkeypatch.setattr(
        graph, "_spread", lambda *dfs: iterations.append(1) or original_spread(*dfs)
    )
    result_df = graph.find_nearest_origins(
        make_df(spark, "src long, dst long", edges),
        make_df(spark, "node long", zip(origins)),
    )
    assert_same_rows(
        result_df,
        [
            (node, *label)
            for node, label in find_nearest_origins_reference(edges, origins).items()
        ],
    )
    assert len(iterations) < 16


def test_names_at_edit_distance_one_share_exactly_one_join_key(spark):
    words = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("a1😀", repeat=size)
    ]
    names_df = make_df(spark, "name string", zip(words))
    probe_df, index_df = (
        names_df.select(
            "name", inline(similarity.build_edit_distance_keys("name", is_probe))
        )
        for is_probe in (True, False)
    )
    matches = collect_rows(
        probe_df.join(index_df.toDF("other", "key", "_"), "key").select(
            "name", "other", "distance"
        )
    )

    def is_one_edit_apart(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    one_edit_pairs = [
        (a, b, 1) for a, b in product(words, words) if is_one_edit_apart(a, b)
    ]
    assert_same_rows(
        [row for row in matches if row[0] != row[1] or row[2] == 0],
        one_edit_pairs + [(word, word, 0) for word in words],
    )


@pytest.mark.parametrize(
    ("threshold", "crowd"),
    [(Fraction(4, 5), 1000), (Fraction(4, 5), 2), (Fraction(1, 2), 20)],
)
def test_splitting_large_buckets_preserves_all_similar_pairs(
    spark, monkeypatch, threshold, crowd
):
    monkeypatch.setattr(similarity, "_CROWD", crowd)
    rng = random.Random(11)
    prefixes = ["", "abab", "северноеотделение"]
    words = {
        rng.choice(prefixes) + "".join(rng.choices("abc", k=rng.randint(3, 9)))
        for _ in range(300)
    }
    trigrams = {
        word: {word[i : i + 3] for i in range(len(word) - 2)} for word in sorted(words)
    }
    overlaps = (
        (a, b, len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    expected = [
        (a, b, intersection / union)
        for a, b, intersection, union in overlaps
        if Fraction(intersection, union) >= threshold
    ]
    assert len(expected) > 100
    assert_same_rows(
        similarity.find_similar_pairs(
            make_df(spark, "name string", zip([*words, None, "ab"])), threshold
        ),
        expected,
    )


@pytest.mark.parametrize("schools", [60, 1000])
def test_staged_row_count_stays_linear_for_near_duplicate_names(
    spark, monkeypatch, schools
):
    staged_dfs, original_stage = [], similarity.stage
    monkeypatch.setattr(
        similarity,
        "stage",
        lambda *args: staged_dfs.append(original_stage(*args)) or staged_dfs[-1],
    )
    name_template = "коммунальноегосударственноеучреждениеобщеобразовательнаясредняяшкола{}отделаобразованияакиматагорода"
    names_df = make_df(
        spark,
        "name string",
        [(name_template.format(number),) for number in range(1, schools + 1)],
    )
    assert (
        similarity.find_similar_pairs(names_df).count() == schools * (schools - 1) // 2
    )
    assert sum(df.count() for df in staged_dfs) < 300 * schools


def test_frequent_value_estimates_stay_within_error_bound(spark):
    rng = random.Random(2)
    values = [
        None if i % 3 == 0 else str(int(rng.paretovariate(0.25))) for i in range(90_000)
    ]
    df = make_df(spark, "value string, empty string", zip(values)).repartition(3)
    frequent_values = collect_rows(
        find_frequent_values(df, ["value", "empty"], share=0.02, error=0.01)
    )
    counts = Counter(filter(None, values))
    assert {
        (column, non_null_count) for column, _, non_null_count, _ in frequent_values
    } == {("value", 60_000)}
    assert {value for value, count in counts.items() if count >= 1200} <= {
        row[1] for row in frequent_values
    }
    assert all(
        600 <= estimate <= counts[value] <= estimate + 600
        for _, value, _, estimate in frequent_values
    )
