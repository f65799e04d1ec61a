"""Spelling variants of the words of a corpus, found through an index of variable-length grams.

Two words are near if one insertion, deletion or replacement turns one into the
other. An intact stretch then remains in both, so near words meet in the lists of
an index by grams. Short grams are shared by too many words: a dictionary of the
frequent ones tells at each place of a word how long its gram must be to be rare.

A change touches only the grams that cover it. Per word, the largest number that
one change can touch is known, so a near word is in one of the lists of its
rarest grams, one more than that number. Only these lists are merged, and each
pair is then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import map_rows, written

#: Letters of words: A-Z, a-z, and the Latin-1 letters with their two signs.
LETTER = "[A-Za-z\u00C0-\u00FF]"
#: Different words that a task counts before it passes the counts on.
COUNTED = 200_000
#: Signs that begin and end a word in its grams.
BEGIN, END = "^", "$"
SHORTEST_GRAM, LONGEST_GRAM = 3, 8
#: At most this many grams of the dictionary per gram length and place in a word, whatever the number of words.
DICTIONARY = 20_000


def count_words(documents: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """word and n: the words of all texts that are long and frequent enough.

    Words are unbroken runs of letters, with only A-Z in lower case. Null and empty
    texts have none.
    """
    word = re.compile(f"{LETTER}{{{shortest},}}")

    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        counts: Counter[str] = Counter()
        for (text,) in documents:
            # In bytes, only ASCII letters have a lower case.
            counts.update(word.findall((text or "").encode().lower().decode()))
            if len(counts) > COUNTED:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    counts = map_rows(documents.select("text"), rows, "word string, n long", 4096)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def longest_gram(length: int) -> int:
    """Longest gram for words of ``length`` letters: about half, so that one change leaves a gram intact."""
    return min(LONGEST_GRAM, (length + 2) // 2)


def signature(word: str, frequent: set[str], longest: int) -> list[tuple[str, int]]:
    """The grams, with places, of which a near word shares at least one.

    The gram at a place is the shortest that isn't in ``frequent``, if that is
    short enough and the word doesn't end first.
    """
    text = BEGIN + word + END
    grams, change = [], [0] * (len(text) + 1)
    for at in range(max(1, len(text) - SHORTEST_GRAM + 1)):
        end = at + SHORTEST_GRAM
        while end < len(text) and end - at < longest and text[at:end] in frequent:
            end += 1
        grams.append((text[at:end] in frequent, text[at:end], at))
        change[at] += 1
        change[min(end, len(text))] -= 1
    # All words order their grams alike, so the first that two near words share is early enough in both.
    return [(gram, at) for _, gram, at in sorted(grams)[: max(accumulate(change)) + 1]]


def _classes(words: DataFrame) -> DataFrame:
    """``words`` once per length that a pair's shorter word can have: its own, and one less."""
    length = F.length("word")
    return words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))


def frequent_grams(words: DataFrame, dictionary: int = DICTIONARY) -> DataFrame:
    """size and gram: the grams that more than one in ``dictionary`` words have, but for very few words.

    Fewer than ``dictionary`` times the grams of one word qualify, so the result is
    bounded however many words there are.
    """
    text = F.concat(F.lit(BEGIN), "word", F.lit(END))
    longest = F.least(F.lit(LONGEST_GRAM), F.floor((F.col("size") + 2) / 2))
    lengths = F.sequence(F.lit(SHORTEST_GRAM), F.greatest(longest, F.lit(SHORTEST_GRAM)).cast("int"))
    # A word has fewer places than letters; sequence() would run backwards for grams longer than the text.
    grams = F.flatten(F.transform(lengths, lambda q: F.when(F.length(text) >= q, F.transform(
        F.sequence(F.lit(1), F.length(text) - q + 1), lambda at: F.substring(text, at, q))).otherwise(
        F.array().cast("array<string>"))))
    counts = _classes(words).select("size", F.explode(grams).alias("gram")).groupBy("size", "gram").count()
    least = F.greatest(F.lit(30), words.agg(F.count("*")).scalar() / dictionary)
    return counts.where(F.col("count") > least).select("size", "gram")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: word, near, near_n.

    ``words`` has word, each once, and n.
    """
    frequent: dict[int, set[str]] = {}
    for size, gram in frequent_grams(words).toLocalIterator():
        frequent.setdefault(size, set()).add(gram)
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def rows(words: Iterable[tuple]) -> Iterator[tuple]:
        for word, n, size in words:
            letters = 0
            for letter in word:
                letters |= 1 << ord(letter) % 63
            grams, places = zip(*signature(word, shared.value.get(size, set()), longest_gram(size)))
            yield word, n, size, letters, grams, places

    lists = written(map_rows(_classes(words), rows, "word string, n long, size int, letters long, grams array<string>, "
                                                    "places array<int>"), "gram-lists")
    keys, longer = ["size", "gram", "at"], F.length("word") > F.col("size")
    entries = lists.select("size", "letters", "word", "n", longer.alias("longer"), F.inline(F.arrays_zip("grams", "places")))
    # Behind the letter that the shorter word lacks, all places of the longer one are one higher.
    at = F.when(F.col("longer"), F.array("places", F.col("places") - 1)).otherwise(F.array("places"))
    entries = entries.select("*", F.explode(at).alias("at")).withColumnRenamed("grams", "gram")
    a = entries.where("not longer").select(*keys, *[F.col(c).alias(f"a_{c}") for c in ("letters", "word", "n")])
    b = entries.select(*keys, "longer", *[F.col(c).alias(f"b_{c}") for c in ("letters", "word", "n")])
    # One change replaces at most one letter by another, which is cheaper to test than the distance.
    alike = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2
    pairs = a.join(b, keys).where((F.col("longer") | (F.col("a_word") < F.col("b_word"))) & alike
                                  & (F.levenshtein("a_word", "b_word", 1) == 1))
    pairs = pairs.select("a_word", "a_n", "b_word", "b_n").distinct()
    one_way = lambda a, b: F.struct(F.col(f"{a}_word").alias("word"), F.col(f"{b}_word").alias("near"),
                                    F.col(f"{b}_n").alias("near_n"))
    return pairs.select(F.inline(F.array(one_way("a", "b"), one_way("b", "a"))))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where each word ends that follows ``forms`` (word, form) to the last one.

    Chains must have an end. Each round doubles the steps that a row covers.
    """
    found = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved"))
        longer = written(longer, "forms")
        found = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with the more frequent word that it is probably a misspelling of.

    ``words`` has word, each once, and n, its frequency. Returns word, form (the
    near word of the largest n, ties to the smaller word, if that n is at least
    ``ratio`` times the word's own; else null), root (the last of the forms that
    follow from word, or word itself), n, n_near (near words) and form_n. Null
    words are left out; an empty table gives none.
    """
    words = written(words.where("word is not null and n is not null").select("word", "n"), "words")
    # The largest n first, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    fits = -F.col("best.less") >= ratio * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "variants")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
