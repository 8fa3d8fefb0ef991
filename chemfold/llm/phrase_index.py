"""Finding benchmark passages in training documents through a positional inverted index.

The index keeps, for each term, the documents and positions where it stands.  A phrase is searched
from its rarest terms: their position lists, shifted by the terms' offsets in the phrase, must
meet in the same start.  Only terms that some phrase is searched by are indexed, which keeps the
frequent words out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemfold.llm.text import ascii_lower, split_words, stored
from chemfold.session import new_run_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATOR_CHARS = "".join(map(chr, range(128)))
for _c in string.digits + string.ascii_lowercase:
    SEPARATOR_CHARS = SEPARATOR_CHARS.replace(_c, "")


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, a-z and all characters beyond ASCII."""
    return split_words(ascii_lower(text), SEPARATORS, SEPARATOR_CHARS)


def phrases_of(items: DataFrame, length: int) -> DataFrame:
    """``item_id, phrase, terms``: each run of ``length`` words, or all words of a shorter item."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("terms"))
            .select("item_id", F.xxhash64("terms").alias("phrase"), "terms").distinct())


def positions(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, term, position`` of every occurrence of the given terms."""
    return (docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "word"))
            .select("doc_id", F.xxhash64("word").alias("term"), "position").join(terms, "term"))


def find_phrases(docs: DataFrame, items: DataFrame, length: int = 13, slack: int = 0) -> tuple[DataFrame, DataFrame]:
    """Occurrences of the items' phrases in the documents, and which items have which phrase.

    Returns ``doc_id, phrase, start, n_words, exact`` and ``item_id, phrase``.  With ``slack`` 0 all
    occurrences are exact.  With more, places where a phrase's two rarest terms stand at most
    ``slack`` words nearer or farther than in the phrase are returned as well, ``exact`` false.
    Texts without words, null or empty, match nothing; repeated items count once.
    """
    root = new_run_dir(docs.sparkSession, "phrases")
    docs = docs.select("doc_id", "text")
    phrases = stored(phrases_of(items, length), f"{root}/phrases")
    each = phrases.select("phrase", "terms").distinct()
    spelled = (each.select("phrase", F.size("terms").alias("n_words"), F.posexplode("terms").alias("offset", "word"))
               .select("phrase", "n_words", "offset", F.xxhash64("word").alias("term")))
    terms = stored(spelled.select("term").distinct(), f"{root}/terms")
    frequency = stored(positions(docs, terms).groupBy("term").count(), f"{root}/frequency")
    rarest = Window.partitionBy("phrase").orderBy("count", "term", "offset")
    # A phrase with a term that no document has can't occur.
    anchors = (spelled.join(frequency, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
               .withColumn("rank", F.row_number().over(rarest))
               .withColumn("least", F.min("count").over(Window.partitionBy("phrase")))
               .where("rank <= 2 and least > 0").select("phrase", "n_words", "offset", "term", "rank"))
    anchors = stored(anchors, f"{root}/anchors")
    index = stored(positions(docs, anchors.select("term").distinct()).repartition("term", "doc_id")
                   .sortWithinPartitions("term", "doc_id", "position"), f"{root}/index")
    at = (F.col("position") - F.col("offset")).alias("start")
    first = index.join(anchors.where("rank = 1"), "term").select("doc_id", "phrase", "n_words", at)
    second = index.join(anchors.where("rank = 2"), "term").select("doc_id", "phrase", at)
    if slack:
        near = F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack))
        second = second.select("doc_id", "phrase", near.alias("start")).distinct()
    found = (first.where("n_words > 1").join(second, ["doc_id", "phrase", "start"])
             .unionByName(first.where("n_words = 1")))
    found = found.groupBy("doc_id").agg(F.collect_set(F.struct("phrase", "start", "n_words")).alias("found"))
    read = docs.join(found, "doc_id").select("doc_id", "found", words_of(F.col("text")).alias("words"))
    exact = lambda x: (x["start"] >= 0) & (F.xxhash64(F.slice("words", F.greatest(x["start"], F.lit(0)) + 1, x["n_words"])) == x["phrase"])
    flagged = F.transform("found", lambda x: x.withField("exact", exact(x)))
    matches = read.select("doc_id", F.inline(flagged))
    return matches if slack else matches.where("exact"), phrases.select("item_id", "phrase")


def covered_words(spans: Column) -> Column:
    """How many positions an array of ``start, n_words`` spans covers."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda s, x: F.struct(F.greatest(s["end"], x["start"] + x["n_words"]).alias("end"),
                                 (s["n"] + F.greatest(x["start"] + x["n_words"] - F.greatest(s["end"], x["start"]), F.lit(0))).alias("n"))
    return F.aggregate(F.array_sort(spans), begin, step, lambda s: s["n"])


def contamination(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every document.

    ``n_hit`` counts the words inside any occurrence of a phrase of ``items``; ``item_ids`` lists the
    items found, as sorted strings.  Documents without words have none of either.
    """
    matches, phrases = find_phrases(docs, items, length)
    matches = stored(matches, f"{new_run_dir(docs.sparkSession, 'matches')}/matches")
    hit = matches.groupBy("doc_id").agg(
        covered_words(F.collect_set(F.struct("start", "n_words"))).cast("long").alias("n_hit"))
    names = (matches.select("doc_id", "phrase").distinct().join(phrases, "phrase")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(hit, "doc_id", "left").join(names, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
