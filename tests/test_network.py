"""Test the graph queries against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest

from tests.support import LARGE_INPUT_CONF, parse_ts, frame, rows, fetch_sql_rows
from tidepeg.functions.assets import ZERO_ADDRESS
from tidepeg.operators import graph, mixing, paths
from tidepeg.queries import network
from tidepeg.queries.fragments import (
    ENTITIES_CTE,
    REGISTERED_ADDRESSES_CTE,
    USDT_PAYMENTS_CTE,
)
from tidepeg.session import override_config


def links(tables):
    columns = "block_timestamp, from_address, to_address, amount"
    return fetch_sql_rows(
        tables,
        f"WITH {USDT_PAYMENTS_CTE} SELECT {columns} FROM paid WHERE from_address <> to_address",
    )


def test_clusters_match_flood_fill(spark, tables):
    service_addresses = {
        ZERO_ADDRESS,
        *dict(fetch_sql_rows(tables, f"WITH {ENTITIES_CTE} FROM entities")),
    }
    neighbours = defaultdict(set)
    for _, sender, receiver, _ in links(tables):
        if not {sender, receiver} & service_addresses:
            neighbours[sender].add(receiver)
            neighbours[receiver].add(sender)
    expected, unvisited = [], set(neighbours)
    while unvisited:
        cluster, frontier = set(), {unvisited.pop()}
        while frontier:
            cluster |= frontier
            frontier = (
                set().union(*(neighbours[address] for address in frontier)) - cluster
            )
        unvisited -= cluster
        summary = min(cluster), len(cluster)
        expected += [(address, *summary) for address in cluster]
    assert rows(network.address_clusters(spark, tables)) == sorted(expected)


@pytest.mark.parametrize("edges_per_task", [50, 10_000])
def test_chain_and_star_graphs_each_form_one_component(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graph, "_EDGES_PER_TASK", edges_per_task)
    chain = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(2000)]
    star = [(f"s{n:04d}", "s-hub") for n in range(2000)]
    with override_config(spark, LARGE_INPUT_CONF):
        actual = rows(
            graph.connected_components(
                frame(spark, "src string, dst string", chain + star + chain[:9])
            )
        )
    assert len({component for _, component in actual}) == 2
    assert Counter((node[0], component[0]) for node, component in actual) == {
        ("c", "c"): 2001,
        ("s", "s"): 2001,
    }


def breadth_first_search(edges, sources):
    frontier = {node: node for node in sources}
    visited, hops = {}, 0
    while frontier:
        visited |= {node: (node, hops, source) for node, source in frontier.items()}
        candidates = [
            (frontier[src], dst)
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier, hops = {
            dst: source for source, dst in sorted(candidates, reverse=True)
        }, hops + 1
    return sorted(visited.values())


def find_earliest_arrivals(edges, origin):
    arrivals = {origin: datetime.min}
    previous_arrivals = None
    while arrivals != previous_arrivals:
        previous_arrivals = dict(arrivals)
        for ts, src, dst, *_ in sorted(edges):
            if arrivals.get(src, datetime.max) <= ts < arrivals.get(dst, datetime.max):
                arrivals[dst] = ts
    return sorted((node, ts) for node, ts in arrivals.items() if node != origin)


def test_hops_match_breadth_first_search(spark, tables):
    wallets = [
        address
        for (address,) in fetch_sql_rows(
            tables, f"WITH {REGISTERED_ADDRESSES_CTE} FROM registered"
        )
    ]
    bfs_rows = breadth_first_search(
        [(receiver, sender) for _, sender, receiver, _ in links(tables)], wallets
    )
    assert rows(network.hops_to_registry(spark, tables)) == [
        row for row in bfs_rows if row[1] > 0
    ]


def test_minted_funds_trace_matches_earliest_arrivals(spark, tables):
    entities = dict(fetch_sql_rows(tables, f"WITH {ENTITIES_CTE} FROM entities"))
    expected = [
        (*row, entities.get(row[0]))
        for row in find_earliest_arrivals(links(tables), ZERO_ADDRESS)
    ]
    assert rows(network.trace_minted_funds(spark, tables)) == expected


@pytest.mark.parametrize("seed", range(2))
def test_chain_shortcutting_preserves_paths_with_random_cross_edges(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(paths, "PRUNE_EVERY", 1 + seed % 2)
    monkeypatch.setattr(paths, "SHORTEN_AFTER", 0)
    rng = random.Random(seed)
    start = parse_ts("2024-01-01")
    raw_edges = [(n // 2, n, n + 1) for n in range(400)]
    raw_edges += [
        (src // 2 + rng.randrange(-5, 30), src, rng.randrange(400))
        for src in rng.choices(range(400), k=8)
    ]
    edges = [
        (start + timedelta(seconds=offset), f"n{src}", f"n{dst}")
        for offset, src, dst in raw_edges
    ]
    edges_df = frame(spark, "time timestamp, src string, dst string", edges)
    sources = ["n0", "n77"]
    nearest_df = paths.find_nearest_sources(
        edges_df, frame(spark, "node string", zip(sources))
    )
    assert rows(nearest_df) == breadth_first_search(
        [edge[1:] for edge in edges], sources
    )
    assert rows(paths.earliest_arrivals(edges_df, "n0")) == find_earliest_arrivals(
        edges, "n0"
    )


def test_longer_path_with_earlier_arrival_reaches_downstream_nodes(spark):
    noon = parse_ts("2024-01-01 12:00")
    evening = parse_ts("2024-01-01 18:00")
    long_path = [(f"n{n}", f"n{n + 1}", noon) for n in range(9)]
    edges = [("mint", "n0", noon), *long_path, ("mint", "n9", evening)]
    edges += [("n9", "end", noon), ("n9", "past", parse_ts("2024-01-01"))]
    arrivals = dict(
        rows(
            paths.earliest_arrivals(
                frame(spark, "src string, dst string, time timestamp", edges), "mint"
            )
        )
    )
    assert arrivals["n9"] == arrivals["end"] == noon
    assert "past" not in arrivals


def test_flow_rank_matches_twenty_pagerank_iterations(spark, tables):
    payments, total_sent = links(tables), Counter()
    for _, sender, _, amount in payments:
        total_sent[sender] += amount
    addresses = {address for _, *endpoints, _ in payments for address in endpoints}
    ranks = {address: 1 / len(addresses) for address in addresses}
    for _ in range(20):
        dangling_mass = sum(ranks[address] for address in addresses - set(total_sent))
        next_ranks = {
            address: (0.15 + 0.85 * dangling_mass) / len(addresses)
            for address in addresses
        }
        for _, sender, receiver, amount in payments:
            next_ranks[receiver] += 0.85 * ranks[sender] * amount / total_sent[sender]
        ranks = next_ranks
    assert dict(rows(network.address_flow_rank(spark, tables))) == pytest.approx(
        ranks, rel=1e-9
    )


def test_exposure_matches_fixed_point_within_tolerance(spark, tables):
    exchanges_sql = "SELECT lower(address), min(label) FROM address_labels WHERE label_type = 'cex' AND label IS NOT NULL"
    exchange_by_address = dict(fetch_sql_rows(tables, f"{exchanges_sql} GROUP BY 1"))
    endpoints_sql = ", ".join(
        f"coalesce({side}_address, '{ZERO_ADDRESS}') AS {side}_end"
        for side in ("from", "to")
    )
    payments_sql = f"SELECT block_timestamp, {endpoints_sql}, amount FROM paid WHERE from_end <> to_end"
    payments = fetch_sql_rows(tables, f"WITH {USDT_PAYMENTS_CTE} {payments_sql}")
    balance, funds = Counter(), Counter()
    legs = [
        leg
        for ts, src, dst, amount in payments
        for leg in ((ts, False, src, amount), (ts, True, dst, amount))
    ]
    for _, is_inflow, address, amount in sorted(legs):
        funds[address] += amount if is_inflow else max(amount - balance[address], 0)
        balance[address] = max(balance[address] + (amount if is_inflow else -amount), 0)
    index = {address: i for i, address in enumerate(funds)}
    edges = [
        (index[src], index[dst], amount / funds[dst])
        for _, src, dst, amount in payments
        if dst != ZERO_ADDRESS and dst not in exchange_by_address
    ]
    edges = np.array(
        edges, dtype=[("sender", int), ("receiver", int), ("weight", float)]
    )
    expected = {}
    for exchange in set(exchange_by_address.values()):
        seed_share = share = np.array(
            [exchange_by_address.get(address) == exchange for address in index],
            dtype=float,
        )
        for _ in range(2000):
            share = seed_share + np.bincount(
                edges["receiver"], share[edges["sender"]] * edges["weight"], len(index)
            )
        expected |= {
            (address, exchange): share[i]
            for address, i in index.items()
            if share[i] and not seed_share[i]
        }

    residuals = Counter()
    for (address, _), share in expected.items():
        residuals[address] += share
    for address, exchange, share, amount in rows(
        network.exchange_exposure_share(spark, tables)
    ):
        assert share <= expected[address, exchange] + 1e-9 and amount == pytest.approx(
            share * funds[address]
        )
        residuals[address] -= share
    assert max(residuals.values(), default=0) <= 0.001


def test_shares_propagate_in_batches_only_from_nodes_with_outgoing_edges(
    spark, monkeypatch
):
    origins = [f"exchange {i}" for i in range(20)]
    inflows = [(0, None, origin, 1.0) for origin in origins] + [
        (leaf, 0, None, 1.0) for leaf in range(1, 50)
    ]
    sent_row_counts = []

    def send_spy(edges, values, **options):
        sent_row_counts.append(values.count())
        return graph.send(edges, values, **options)

    monkeypatch.setattr(mixing, "send", send_spy)
    shares_df = mixing.compute_origin_shares(
        frame(spark, "dst long, src long, origin string, weight double", inflows), 0.001
    )
    assert rows(shares_df) == [
        (node, origin, pytest.approx(0.05))
        for node in range(50)
        for origin in sorted(origins)
    ]
    assert max(sent_row_counts) == 2
