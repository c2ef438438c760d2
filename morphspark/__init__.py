"""morphspark: Japanese morphological analysis of table columns, as Spark jobs.

The dictionary is held as DataFrames, text is cut into sentence segments, and
each distinct segment is solved once: dictionary words are found with a
broadcast join over bounded n-grams, unknown words are proposed from runs of one
character class, and the cheapest path through the resulting lattice is chosen.
Tokens are then joined back to every row that carries the text.
"""

from morphspark.sources.lexicon import Lexicon, read_lexicon
from morphspark.operators.tokenize import Mode, tokenize, tokens_per_text

__all__ = ["Lexicon", "Mode", "read_lexicon", "tokenize", "tokens_per_text"]
