"""Lexicon-based sentiment analysis of short social posts on Spark, for batch and streaming."""

from moodline.operators.scoring import score
from moodline.sources.track_terms import TrackTerms
from moodline.sources.word_lists import WordLists
from moodline.storage.sentiment import SentimentTable

__all__ = ["SentimentTable", "TrackTerms", "WordLists", "score"]
