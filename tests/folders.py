"""Small test data folders. All rows, including the corrupted ones, are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithgraph.sources.tables import SCHEMAS

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
HUB, SECOND_HUB = 5_000_000_001, -7

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_INVALID_TIMESTAMPS = (
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-3-01 10:00:00",
    "2024-03-01T10:00:00",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00\n",
    "2024-03-01 10:00:00,250",
    '"2024-03-01 10:00:00"',
)
_EDGE_CASE_LINES = (
    "",
    " ",
    ",",
    ",,,",
    '"',
    '","',
    "src,dst",
    "1",
    "1,",
    "1,2",
    "1,2,,",
    "1,,2",
    "1, 2",
    "1;2",
    "1\t2",
    "1,2\r",
    "1,2\n3,4",
    "1,%0A",
    '"1","2"',
    '"1,2"',
    '""1"",2',
    "+001,-02",
    "1.0,2",
    "１,2",
    "1,2147483648",
    "1,1,01",
    f"{LARGEST_ID},{SMALLEST_ID}",
    f"{LARGEST_ID + 1},1",
    "0" * 30 + "7,8",
    '2,1,"2024-03-10 02:30:00"',
    "2,1,1969-12-31 23:59:59,extra",
    "2,1,2024-02-30 00:00:00",
    "x,1,never",
    "1,2," + "z" * 30_000,
)


def write_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write every table of a data folder as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_empty_folder(folder: Path) -> str:
    """Write tables that contain no usable rows."""
    return write_folder(
        folder, graph_edges=[(1, None)], start_vertices=[(1, 1)], heldout_links=[(1, 2)]
    )


def write_skewed_folder(folder: Path, seed: int = 1) -> str:
    """Write skewed tables with two hubs, a hot pair in a third of the rows, extreme ids, nulls and duplicates."""
    rng = random.Random(seed)
    ids = [SMALLEST_ID, LARGEST_ID, 0, *rng.sample(range(10, 1000), 87)]
    rng.shuffle(ids)
    communities = [ids[start : start + 6] for start in range(0, 60, 6)]
    community_edges = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.6
    ]
    community_edges += [(rng.choice(ids[:60]), vertex) for vertex in ids[50:72]]
    hub_edges = [(HUB, vertex) for vertex in ids[15:78]] + [
        (vertex, SECOND_HUB) for vertex in [HUB, *ids[:70:2]]
    ]
    small_component_edges = [
        *zip(ids[78:83], ids[79:83] + ids[78:79]),
        *((ids[83], leaf) for leaf in ids[84:87]),
        (ids[87], ids[88]),
    ]
    self_loops = [(vertex, vertex) for vertex in (ids[3], ids[20], ids[87], ids[89])]
    pairs = community_edges + hub_edges + small_component_edges + self_loops
    invalid_pairs = [(None, ids[0]), (ids[1], None), (None, None), (2000, None)]

    edges = (
        pairs
        + [pair[::-1] for pair in rng.sample(pairs, 15)]
        + invalid_pairs
        + [hub_edges[0]] * 120
    )
    labels = [
        (vertex, label)
        for label, community in enumerate(communities)
        for vertex in community
        if rng.random() < 0.8
    ]
    labels += [(ids[0], 7), (ids[0], 7), (ids[1], None), (None, 1), (3000, 2)]
    starts = [(i % 6, rng.choice(ids)) for i in range(12)] + [
        (6, None),
        (6, 3000),
        (7, HUB),
        (7, HUB),
        (8, ids[79]),
    ]
    held_out = (
        [tuple(rng.sample(ids, 2)) for _ in range(250)]
        + rng.sample(pairs, 30)
        + invalid_pairs
        + [(ids[16], ids[70])] * 140
    )
    feeds = ("edges", "contacts", "labels", "heldout", "starts", "Edges")
    lines = [
        (feed, f"{feed}\t0.csv", line)
        for feed in feeds
        for line in (*_EDGE_CASE_LINES, *[f"{HUB},{ids[0]}"] * 30)
    ]
    return write_folder(
        folder,
        graph_edges=edges,
        vertex_labels=labels,
        start_vertices=starts,
        contacts=_contacts(rng, pairs, hub_edges[0], invalid_pairs),
        heldout_links=held_out,
        edge_changes=_changes(
            rng,
            pairs
            + invalid_pairs
            + [tuple(rng.sample(community, 2)) for community in communities * 3],
        ),
        csv_lines=[(line_id, *line) for line_id, line in enumerate(lines, -5)],
    )


def _contacts(
    rng: random.Random, pairs: list, hot_pair: tuple, invalid_pairs: list
) -> list[tuple]:
    start = datetime(2024, 2, 20)
    contact_pairs = [
        pair
        for pair in pairs + invalid_pairs
        for _ in range(rng.choice((1, 1, 1, 2, 5)))
    ] + [hot_pair] * 250
    rows = []
    for pair in contact_pairs:
        event_time = start + timedelta(
            days=rng.randrange(0, 84, 4), seconds=900 * rng.randrange(12)
        )
        delivery_date = event_time.date() + timedelta(
            days=rng.choice((0, 0, 0, 0, -1, 40))
        )
        rows.append(
            (
                *rng.choice((pair, pair[::-1])),
                str(event_time),
                min(delivery_date, (start + timedelta(days=80)).date()),
            )
        )
    redelivered = [(*row[:3], rng.choice(rows)[3]) for row in rng.sample(rows, 30)]
    return (
        rows
        + redelivered
        + [
            (*pairs[0], text, start.date())
            for text in (*_INVALID_TIMESTAMPS, "2024-03-10 02:30:00")
        ]
    )


def _changes(rng: random.Random, pairs: list) -> list[tuple]:
    changed_pairs = rng.sample(pairs, 60)
    timestamps = [
        None,
        *(datetime(2024, 7, day, tzinfo=timezone.utc) for day in range(1, 8)),
    ]
    change_types = ("add", "add", "add", "remove", "remove", "remove", "ADD", "", None)
    rows = [
        (
            i,
            *rng.sample(rng.choice(changed_pairs), 2),
            rng.choice(change_types),
            rng.choice(timestamps),
        )
        for i in range(150)
    ]
    return rows + rng.sample(rows, 10) + [rows[0]] * 80
