"""Sentiment label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class order of the three-way sentiment model: logit index 0, 1, 2.
LABELS = ("negative", "neutral", "positive")
UNKNOWN = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_label(c, label: str) -> Column:
    """Exact, case-sensitive equality; NULL counts as no match."""
    return F.coalesce(_col(c) == F.lit(label), F.lit(False))


def sentiment_weight(c) -> Column:
    """positive 1.0, neutral 0.5, negative 0.0; any other label or NULL has none."""
    c = _col(c)
    return (F.when(c == "positive", F.lit(1.0))
            .when(c == "neutral", F.lit(0.5))
            .when(c == "negative", F.lit(0.0)))


def or_unknown(c) -> Column:
    """NULL or empty becomes ``Unknown``; other values are unchanged."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(UNKNOWN))


def capitalize_first(c) -> Column:
    """First character upper-cased, the rest lower-cased (``initcap`` changes every word)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def display_label(c) -> Column:
    """Series label of a sentiment on the dashboard: ``Unknown`` for NULL/'' then capitalised."""
    return capitalize_first(or_unknown(c))


def label_from_logits(logits, labels=LABELS, default: str = "neutral") -> Column:
    """Label of the largest logit, the first one on ties; an unmapped index gives ``default``."""
    lg = _col(logits)
    idx = F.array_position(lg, F.array_max(lg))
    names = F.array(*[F.lit(x) for x in labels])
    return F.coalesce(F.try_element_at(names, idx.cast("int")), F.lit(default))
