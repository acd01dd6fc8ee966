"""Spelling variants of words, grouped under their likely right form.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Near words are found with pivotal bigrams:

1. The bigrams of each word are ordered by how many words hold them, rare ones
   first.  A word's prefix is its five rarest bigrams.
2. Dynamic programming chooses two bigrams of the prefix that don't overlap:
   the pivots.  A change behind the first pivot leaves the word as it is up to
   there; any other change leaves it as it is from the second pivot on.  Those
   two are chosen of which the fewest words should share these parts.
3. So of two near words, the one whose prefix ends earlier in the order has a
   pivot in the prefix of the other, at the same distance from the start or the
   end of the word, and with nothing changed in between.  Many words may share
   this part, such as a common first syllable.  So pivots are looked up in
   prefixes by this part and the two letters at the other end of the word.  If
   the change is in those two, all the rest is the same, and the word is found
   by that.  Every word found is compared in full.

A word's form is the most frequent near word, if it is much more frequent.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.exact_dedup import normalised
from crashlens.operators.staging import staged

#: ASCII and Latin-1 letters: 90 once lower-cased, so at most 8,100 bigrams.
LETTERS = "[A-Za-zÀ-ÿ]+"

PREFIX = 5


def count_words(documents: DataFrame, text_column: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` for every run of letters in the whole texts, with A-Z
    in lower case, that is long and frequent enough.  Null texts have none."""
    runs = F.regexp_extract_all(normalised(F.col(f"`{text_column}`")), F.lit(LETTERS), F.lit(0))
    words = documents.select(F.explode(runs).alias("word")).filter(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``n``, ``near``
    and ``near_n``.  ``words`` has distinct words of four letters or more."""
    gram = F.expr("explode(array_distinct(transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))))")
    total = words.count()
    held = dict(words.select(gram.alias("gram")).groupBy("gram").count().collect())
    order = {gram: rank for rank, gram in enumerate(sorted(held, key=lambda g: (held[g], g)))}

    def keys(batches):
        for batch in batches:
            found = [_keys(word, total, held, order) for word in batch.column(0).to_pylist()]
            last, prefix, pivots = (list(x) for x in zip(*found)) if found else ([], [], [])
            kind = pa.list_(pa.string())
            columns = [batch.column(0), batch.column(1), pa.array(last, pa.int32()), pa.array(prefix, kind), pa.array(pivots, kind)]
            yield pa.record_batch(columns, ["word", "n", "last", "prefix", "pivots"])

    schema = "word string, n long, last int, prefix array<string>, pivots array<string>"
    keyed = staged(words.select("word", "n").mapInArrow(keys, schema), "spelling_groups")
    # Hashes of the parts are quicker to sort; where two are equal by chance, the words are compared in vain.
    prefixes = keyed.select("word", "n", "last", F.explode("prefix").alias("part")).withColumn("part", F.xxhash64("part"))
    pivots = keyed.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"), F.explode("pivots").alias("part")
    ).withColumn("part", F.xxhash64("part"))
    found = pivots.join(prefixes, "part").filter(
        "last >= near_last and abs(length(word) - length(near)) <= 1 and word <> near and levenshtein(word, near, 1) = 1"
    )
    both = F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    ))
    return found.select(both.alias("pair")).select("pair.*").distinct()


def _keys(word: str, words: int, held: dict[str, int], order: dict[str, int]) -> tuple[int, list[str], list[str]]:
    """Where the word's prefix ends in the order of bigrams; the parts by which
    the word is found; and those by which it looks for others.  ``*`` stands
    for what a part leaves out."""
    grams = [word[at : at + 2] for at in range(len(word) - 1)]
    last = sorted(order[gram] for gram in grams)[:PREFIX][-1]
    prefix = [at for at, gram in enumerate(grams) if order[gram] <= last]  # with all that repeat the last

    # About how many words begin or end like this one, were bigrams independent.
    begin = [held[gram] / words for gram in grams]
    end = begin.copy()
    for at in range(2, len(grams)):
        begin[at] *= begin[at - 2]
        end[-1 - at] *= end[1 - at]
    first, best, ready = (2.0, 0), (4.0, 0, 0), 0
    for at in prefix:
        while prefix[ready] + 2 <= at:
            first = min(first, (begin[prefix[ready]], prefix[ready]))
            ready += 1
        best = min(best, (first[0] + end[at] if ready else 4.0, first[1], at))

    def up_to(at: int) -> str:
        return f"{word[: at + 2]}*{word[-2:]}"

    def onwards(at: int) -> str:
        return f"{word[:2]}*{word[at:]}"

    parts = [part for at in prefix for part in (up_to(at), onwards(at))]
    # All but two letters of a near word are all but one, two or three of this one.
    parts += [part for cut in (1, 2, 3) for part in (f"{word[:-cut]}*", f"*{word[cut:]}")]
    return last, parts, [up_to(best[1]), onwards(best[2]), f"{word[:-2]}*", f"*{word[2:]}"]


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The form is the near word with the largest ``n`` (of equal ones, the first
    in code-point order), or null if that is less than ``ratio`` times the
    word's own ``n``.  The root is where following the forms ends; a word
    without a form is its own root.  No words give an empty table.
    """
    words = staged(words, "spelling_groups")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n"))).alias("best"),
    )
    fits = F.col("best.form_n") >= ratio * F.col("n")
    formed = staged(
        words.join(near, "word", "left").select(
            "word", F.when(fits, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(fits, F.col("best.form_n")).alias("form_n"),
        ),
        "spelling_groups",
    )
    # Each step up multiplies the count, and each round doubles the steps taken.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    most, steps = words.agg(F.max("n")).first()[0] or 0, 1
    while ratio**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling_groups")
        steps *= 2
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
