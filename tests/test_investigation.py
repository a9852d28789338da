import json
from collections import defaultdict
from random import Random

import pytest

from claimsift.operators.components import connected_components
from claimsift.operators.investigation import linked_claim_groups
from claimsift.queries import audit, audit_sql
from tests.compare import assert_matches_sql, run_sql
from tests.tables import claim, columns, make_df


def reference_connected_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = set()
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        components.add(frozenset(component))
    return components


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = (
        [(n, n + 1) for n in range(1000)]
        + [(-1, -n) for n in range(2, 1000)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 4000), rng.randrange(2000, 4000)) for _ in range(1000)
    ]
    a, b = zip(*edges)
    members = defaultdict(list)
    for row in connected_components(columns(spark, a=a, b=b)).collect():
        members[row.component].append(row.vertex)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def reference_claim_groups(claims: list[dict]) -> list[tuple]:
    edges = []
    for row in claims:
        link_keys = [
            ("policy", row["policy_number"]),
            ("person", (row["claimant_name"] or "").lower(), row["insured_zip"]),
            (
                "scene",
                row["incident_date"],
                row["incident_city"],
                row["incident_location"],
            ),
        ]
        edges += [(row["claim_id"], key) for key in link_keys if all(key)]
    fraud_ids = {row["claim_id"] for row in claims if row["fraud_reported"] == "Y"}
    groups = []
    for component in reference_connected_components(edges):
        ids = {vertex for vertex in component if isinstance(vertex, str)}
        summary = (min(ids), len(ids), len(ids & fraud_ids))
        groups += [(claim_id, *summary) for claim_id in ids if len(ids) > 1]
    return sorted(groups)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_linked_claim_groups_match_reference_bfs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    claims = run_sql(data_dir, "FROM claims WHERE claim_id IS NOT NULL").to_pylist()
    assert sorted(
        audit.linked_claim_groups(spark, data_dir).collect()
    ) == reference_claim_groups(claims)


def test_duplicate_claim_ids_merge_links_and_count_as_one_claim(spark):
    claims = [
        claim("a", policy_number="P1"),
        claim("b", policy_number="P1"),
        claim("b", policy_number="P2", fraud_reported="Y"),
        claim("c", policy_number="P2"),
        claim("alone", policy_number="P3"),
        claim("alone", policy_number="P3"),
        claim(None, policy_number="P3"),
    ]
    groups = linked_claim_groups(make_df(spark, "claims", claims)).collect()
    assert sorted(groups) == [(claim_id, "a", 3, 1) for claim_id in "abc"]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_decision_path_entries(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    entries = audit.decision_path_entries(spark, data_dir).toArrow()
    assert_matches_sql(
        entries.drop_columns("value_json"), data_dir, audit_sql.DECISION_PATH_VALUES
    )

    expected_entries = defaultdict(list)
    json_objects_sql = (
        "FROM claims WHERE json_valid(ai_decision_path) AND ai_decision_path LIKE '{%'"
    )
    for row in run_sql(data_dir, json_objects_sql).to_pylist():
        expected_entries[row["claim_id"]] += json.loads(row["ai_decision_path"]).items()
    for row in entries.to_pylist():
        if row["value_kind"] == "raw":
            assert row["value_json"] is None
        else:
            assert (
                row["entry_key"],
                json.loads(row["value_json"]),
            ) in expected_entries[row["claim_id"]]
