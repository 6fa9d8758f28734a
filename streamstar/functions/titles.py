"""Game title expressions: which titles are usable and how they are keyed.

A title is looked up in the game catalog through a normalised search key:
lower-cased, with every run of the separators space . , ; : / collapsed to a
single '+'. Other punctuation, digits and non-ASCII letters are kept, and
nothing is trimmed. Matching against the catalog additionally strips '+'
from both ends, so 'A.B.C.' and 'A B C' find the same game.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose runs become one '+' in a search key.
SEPARATOR_RUN = "[ .,;:/]+"
# The title text that means "unknown game" in the delivered files.
UNKNOWN_TITLE = "-1"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_title(c="game_title") -> Column:
    """True when the title is present and not the unknown sentinel."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(UNKNOWN_TITLE))


def search_key(c="game_title") -> Column:
    """Lower-case, then collapse each separator run to '+'."""
    return F.regexp_replace(F.lower(_col(c)), SEPARATOR_RUN, "+")


def match_key(c="game_title") -> Column:
    """The search key with leading and trailing '+' removed."""
    return F.regexp_replace(search_key(c), r"^\++|\++$", "")
