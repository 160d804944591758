"""The three rating classes and their aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviations for each class, listed in matching order.
SHORT_FORMS = {"low": ("l",), "medium": ("m", "med", "mid"), "high": ("h",)}
RATING_CLASSES = tuple(SHORT_FORMS)

_PADDING = r"\p{IsWhite_Space}*+"


def rating_class(rating: Column) -> Column:
    """Normalise a rating to the first class whose name it contains or whose abbreviation it equals, else null."""
    return F.coalesce(
        *(
            F.when(
                rating.rlike(
                    rf"(?i){name}|\A{_PADDING}(?:{'|'.join(aliases)}){_PADDING}\z"
                ),
                name,
            )
            for name, aliases in SHORT_FORMS.items()
        )
    )
