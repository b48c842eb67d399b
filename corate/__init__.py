"""Item-to-item similarity and recommendations on Apache Spark."""

from corate.config import SimilarityConfig
from corate.operators.extraction import MessageFormat, message_ratings
from corate.operators.ranking import similar_to, top_neighbors, top_pairs
from corate.operators.similarity import item_similarities
from corate.session import build_session
from corate.sources.messages import as_messages
from corate.sources.ratings import as_ratings
from corate.sources.tsv import (
    read_ratings,
    read_similarities,
    write_ratings,
    write_similarities,
)
from corate.storage.tables import read_published

__all__ = [
    "MessageFormat",
    "SimilarityConfig",
    "as_messages",
    "as_ratings",
    "build_session",
    "item_similarities",
    "message_ratings",
    "read_published",
    "read_ratings",
    "read_similarities",
    "similar_to",
    "top_neighbors",
    "top_pairs",
    "write_ratings",
    "write_similarities",
]
