"""DataFrame operators with no domain names in them: deduplication, numbering, reference
checks, list explosion and per-key metrics."""

from strata.operators.dedup import keep_first_per_key, number_per_key, value_order
from strata.operators.explode import explode_ids, explode_tags
from strata.operators.metrics import attach_metrics, enrich, overlap_count
from strata.operators.references import enforce_references, reference_failures

__all__ = [
    "attach_metrics",
    "enforce_references",
    "enrich",
    "explode_ids",
    "explode_tags",
    "keep_first_per_key",
    "number_per_key",
    "overlap_count",
    "reference_failures",
    "value_order",
]
