"""Bitmap prefilter used by the corpus operators to reduce join input before the shuffle."""

from fleetmart.operators.prefilter import may_be_among

__all__ = ["may_be_among"]
