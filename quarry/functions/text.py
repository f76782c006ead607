"""Text column expressions: word tokens, padding and the stop-word list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop words (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in their stored order.  Kept as text so SQL checks can use the same list.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
hers herself it its itself they them their theirs themselves what which who whom this that these
those am is are was were be been being have has had having do does did doing a an the and but if or
because as until while of at by for with about against between into through during before after
above below to from up down in out on off over under again further then once here there when where
why how all any both each few more most other some such no nor not only own same so than too very s
t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't
couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's
would""".split())

# Characters that separate word tokens: space, tab, newline and ASCII punctuation except the apostrophe.
WORD_SEPARATORS = " \t\n" + "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# The same set as a Java regular-expression character class.
WORD_SEPARATOR_CLASS = "[ \\t\\n!\"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]\\^_`{|}~]"

# Placeholder for missing question text; the word tokenizer turns it into the token "na".
MISSING_TEXT = "_na_"


def word_tokens(text: Column) -> Column:
    """Lower-case and split at separators, keeping the non-empty pieces in order."""
    return F.filter(F.split(F.lower(text), WORD_SEPARATOR_CLASS + "+"), lambda t: t != F.lit(""))


def pad_left(ids: Column, maxlen: int = 100, value: int = 0) -> Column:
    """Keep the last ``maxlen`` ids and pad on the left with ``value`` to exactly ``maxlen``."""
    padded = F.concat(F.array_repeat(F.lit(value), maxlen), ids)
    return F.slice(padded, -maxlen, maxlen)
