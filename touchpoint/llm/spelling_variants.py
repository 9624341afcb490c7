"""Groups of words that are one another's misspellings, over a reduced alphabet.

Letters are mapped to a few symbols, so that the words one edit away from a
reduced word are few enough to be generated: all its deletions and
replacements. Joined with the reduced vocabulary they give every pair of words
that may be one edit apart, and only a few others; the original strings decide.
An insertion is a deletion seen from the longer word, and a replacement is
generated from the side with the larger symbol only, so no pair is met twice.

A word's form is the most frequent word one edit away, if that one is clearly
more frequent. Forms of forms lead to a root. Each form is at least twice as
frequent as its word, so these ways are short, and doubling them takes a few joins.

Defined cases: a null or empty text has no words; only A to Z are lower-cased,
so accented capitals are letters of their own; of equally frequent neighbours
the first in code-point order is the form; without words there are no rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpoint.llm.common import stored

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_WORD = 5
FEWEST_OCCURRENCES = 3
#: How many times as frequent as a word its form must be.
FORM_RATIO = 2
SYMBOLS = "01234567"
_ALPHABET = ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
_REDUCED = "".join(SYMBOLS[ord(letter) % len(SYMBOLS)] for letter in _ALPHABET)


def runs(text: Column) -> Column:
    """All maximal runs of letters."""
    return F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+"), F.lit(0))


def lowered(run: Column) -> Column:
    return F.when(run == F.lower(run), run).otherwise(F.translate(run, ascii_uppercase, ascii_lowercase))


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for all words long and frequent enough."""
    found = docs.select(F.explode(runs(F.col(f"`{text}`"))).alias("run")).where(F.length("run") >= SHORTEST_WORD)
    return found.groupBy(lowered(F.col("run")).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_OCCURRENCES)


def _neighbourhood(reduced: Column) -> Column:
    """The reduced word itself, then all that it becomes by a deletion or by a replacement with a smaller symbol."""
    places = F.sequence(F.lit(1), F.length(reduced))
    before = lambda i: F.substring(reduced, F.lit(1), i - 1)
    after = lambda i: F.substring(reduced, i + 1, F.length(reduced))
    smaller = lambda i: F.slice(F.array(*map(F.lit, SYMBOLS)), F.lit(1), F.substring(reduced, i, F.lit(1)).cast("int"))
    deleted = F.transform(places, lambda i: F.concat(before(i), after(i)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(smaller(i), lambda s: F.concat(before(i), s, after(i)))))
    return F.array_distinct(F.concat(F.array(reduced), deleted, replaced))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced character, in both orders."""
    reduced = words.withColumn("reduced", F.translate("word", _ALPHABET, _REDUCED))
    around = reduced.select("word", "n", F.posexplode(_neighbourhood(F.col("reduced"))).alias("place", "reduced"))
    others = reduced.select("reduced", F.col("word").alias("other"), F.col("n").alias("other_n"))
    met = around.join(others, "reduced").where("place > 0 or word < other")
    pairs = met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")
    names = pairs.columns
    ordered = lambda *columns: F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    return pairs.select(F.inline(F.array(ordered(*names), ordered("other", "other_n", "word", "n"))))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for all words that have a form."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "ways")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "ways")
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word of a vocabulary with its form, the root of its forms, and its number of near words."""
    words = stored(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    clear = -F.col("best.n") >= FORM_RATIO * F.col("n")
    form, form_n = F.when(clear, F.col("best.word")), F.when(clear, -F.col("best.n"))
    found = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"), form_n.alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
