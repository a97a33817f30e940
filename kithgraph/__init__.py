"""Seeded community search and temporal link prediction on Spark DataFrames."""

from kithgraph.operators.community.search import search_communities
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.history import ContactHistory
from kithgraph.operators.links.recommend import top_new_links
from kithgraph.operators.temporal.contacts import valid_contacts
from kithgraph.plans.community_detection import detect_local_communities
from kithgraph.plans.edge_maintenance import EdgeStore, TriangleStore
from kithgraph.plans.link_prediction import predict_links, score_contacts
from kithgraph.plans.prediction_refresh import PredictionStore
from kithgraph.plans.resumable_search import resume_community_detection
from kithgraph.runtime.scratch import scratch_scope
from kithgraph.settings import PredictionSettings, SearchSettings
from kithgraph.sources.sinks import FolderSink, JdbcSink

__all__ = [
    "ContactHistory",
    "EdgeStore",
    "FolderSink",
    "Graph",
    "JdbcSink",
    "PredictionSettings",
    "PredictionStore",
    "SearchSettings",
    "TriangleStore",
    "detect_local_communities",
    "predict_links",
    "resume_community_detection",
    "score_contacts",
    "scratch_scope",
    "search_communities",
    "top_new_links",
    "valid_contacts",
]
