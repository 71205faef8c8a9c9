"""Text expressions: word tokens, English stop words and story-title cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, Unicode numbers or underscores,
# taken from lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Characters deleted from story titles: left and right double quotation marks, non-breaking
# hyphen, en dash, em dash, left and right single quotation marks, horizontal ellipsis,
# prime, and the ASCII comma.
TITLE_MARKS = "“”‑–—‘’…′,"

# Spark ML's built-in English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words, used as the default stop list for clustering features.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more "
    "most other some such no nor not only own same so than too very s t can will just don "
    "should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm "
    "you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't "
    "weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't "
    "mustn't can't couldn't cannot could here's how's let's ought that's there's what's "
    "when's where's who's why's would"
).split()


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` in order, repeats kept; empty array for null."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def without_words(token_array: Column, words: list[str]) -> Column:
    """Drop every occurrence of the given words, keeping order and repeats of the rest.

    A long ``isin`` list is planned as a hash-set lookup, so the cost per token does not
    grow with the length of the stop list.
    """
    if not words:
        return token_array
    stop = sorted(set(words))
    return F.filter(token_array, lambda t: ~t.isin(stop))


def clean_title(title: Column) -> Column:
    """Delete typographic quotes, dashes, ellipses, primes and commas; null stays null."""
    return F.translate(title, TITLE_MARKS, "")
