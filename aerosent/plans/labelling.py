"""The comment labelling job over landed listing pages, as one batch.

Explode the pages, tag each sighting with its source's airline, keep each
comment's first sighting, clean it, drop empty texts, classify it and number
the survivors 1, 2, ... by (fetch_seq, pos).  ``aerosent.streaming.labelling``
runs the same steps incrementally; both give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerosent.operators.listing import clean_comments, explode_listing, first_sightings, tag_airline
from aerosent.operators.models import classify_sentiment
from aerosent.operators.scans import assign_ids

LABELLED_COLUMNS = ("id", "event_time", "airline", "text", "sentiment")


def label_first_sightings(first: DataFrame, model, start_id: int = 1) -> DataFrame:
    """Clean, classify and number first sightings (the tail shared with the stream)."""
    labelled = classify_sentiment(clean_comments(first), model)
    return assign_ids(labelled, ["fetch_seq", "pos"], "id", start=start_id) \
        .select(*LABELLED_COLUMNS)


def label_comments(pages: DataFrame, source_map: DataFrame, model) -> DataFrame:
    """Numbered, labelled comment rows from landed listing pages."""
    first = first_sightings(tag_airline(explode_listing(pages), source_map))
    return label_first_sightings(first, model)
