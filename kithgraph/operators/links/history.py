"""Derive the previously contacted pairs and the graph of growing links from a contact log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.temporal.snapshots import (
    IS_LINK,
    Timeline,
    filter_growing_links,
    compute_pair_weights,
)
from kithgraph.runtime.scratch import store
from kithgraph.settings import PredictionSettings


@dataclass(frozen=True)
class ContactHistory:
    """The time-weighted ``graph`` of a contact log and its ``known`` pairs ``(*by, src, dst)``, excluding self-pairs.

    A pair is known if it has any valid contact, even if its weight excluded it from the graph.
    """

    graph: Graph
    known: DataFrame

    @classmethod
    def from_contacts(
        cls,
        contacts: DataFrame,
        settings: PredictionSettings = PredictionSettings(),
        timeline: Timeline | None = None,
    ) -> "ContactHistory":
        """Build the history by computing pair weights from valid contacts ``(src, dst, ts)``."""
        return cls.from_weights(compute_pair_weights(contacts, settings, timeline))

    @classmethod
    def from_weights(
        cls, weights: DataFrame, by: Sequence[str] = ()
    ) -> "ContactHistory":
        """Store the decayed weights once and derive both the graph and the known pairs from that table."""
        weights_table = store(weights, links=f"count_if({IS_LINK})")
        graph = Graph.over_links(
            filter_growing_links(weights_table.frame), weights_table.totals["links"], by
        )
        return cls(
            graph, weights_table.frame.filter("src <> dst").select(*by, *PAIR_COLUMNS)
        )
