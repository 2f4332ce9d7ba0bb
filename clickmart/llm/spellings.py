"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

All words form a trie, kept as a table of edges. A state stands for a word, the position
reached in it, the trie node reached by another word, and the edit made on the way. Words
that begin alike share their states, so the first two are one trie node as well. Level by
level, states are joined with the edges: both sides take the same letter, and where none
was edited yet, one side may take another letter or one more. Where both sides end, two
words are neighbours.

The trie is as deep as LEVELS. Longer words meet by what is left of them without one
letter, since a level for each of a hundred thousand letters would take too long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.line_dedup import LOWER, UPPER
from clickmart.llm.storage import written
from clickmart.session import new_output_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
TIMES = 2  # how much more frequent a word's form must be
LEVELS = 32


def letter_runs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, word): every run of Latin letters of every text, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    ascii_only = F.length("run") == F.octet_length("run")
    return runs.select("doc_id", F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


def _node(prefix: Column) -> Column:
    return F.xxhash64(prefix)


def trie_edges(words: DataFrame) -> DataFrame:
    """Rows (parent, letter, child, parent_ends, child_ends, depth), stored by depth of the
    parent. A side ends where its prefix is a word."""
    steps = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("depth"))
    prefix = lambda size: F.substring("word", F.lit(1), size)
    edges = steps.groupBy(
        "depth", _node(prefix(F.col("depth"))).alias("parent"), F.substring("word", F.col("depth") + 1, F.lit(1)).alias("letter"),
        _node(prefix(F.col("depth") + 1)).alias("child")).agg(F.max(F.length("word") == F.col("depth") + 1).alias("child_ends"))
    ends = words.select(_node(F.col("word")).alias("parent"), F.lit(True).alias("parent_ends"))
    edges = edges.join(ends, "parent", "left").withColumn("parent_ends", F.coalesce("parent_ends", F.lit(False)))
    path = new_output_dir(words.sparkSession, "trie_edges")
    edges.repartition("depth", "parent").write.partitionBy("depth").parquet(path)
    return words.sparkSession.read.schema(edges.schema).parquet(path)


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of trie nodes (own, other) whose words are one edit apart; a pair may repeat."""
    deepest = words.agg(F.max(F.length("word"))).first()[0]
    if deepest is None:
        return words.select(F.lit(0).cast("bigint").alias("own"), F.lit(0).cast("bigint").alias("other")).limit(0)
    edges = trie_edges(words)
    # An edited side may have one letter more: its next edge starts a level below.
    near = lambda depth: edges.where(F.col("depth").isin(depth, depth + 1))
    one_more = lambda depth: edges.where(F.col("depth") == depth).select(
        F.col("child").alias("own"), F.col("parent").alias("other"), (F.col("child_ends") & F.col("parent_ends")).alias("ends"))
    states = written(one_more(0), "trie_states")
    found = states.where("ends")
    for depth in range(deepest):
        own = near(depth).select(F.col("parent").alias("own"), "letter", F.col("child").alias("next_own"), F.col("child_ends").alias("own_ends"))
        other = near(depth).select(F.col("parent").alias("other"), "letter", F.col("child").alias("next_other"), F.col("child_ends").alias("other_ends"))
        same_letter = states.select("own", "other").join(own, "own").join(other, ["other", "letter"])
        here = edges.where(F.col("depth") == depth)
        another = here.select("parent", F.col("letter").alias("less"), F.col("child").alias("next_own"), F.col("child_ends").alias("own_ends")).join(
            here.select("parent", "letter", F.col("child").alias("next_other"), F.col("child_ends").alias("other_ends")), "parent").where("less < letter")
        step = lambda rows: rows.select(
            F.col("next_own").alias("own"), F.col("next_other").alias("other"), (F.col("own_ends") & F.col("other_ends")).alias("ends"))
        states = written(step(same_letter).unionByName(step(another)).unionByName(one_more(depth + 1)), "trie_states")
        found = found.unionByName(states.where("ends"))
    return found.select("own", "other")


def long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (own, other) of long words one edit apart, as nodes. Each pair is found by the text
    that is left without the edited letter, so words meet only their neighbours."""
    word = F.col("word")
    left = words.select(_node(word).alias("own"), F.explode(F.transform(F.sequence(F.lit(1), F.length(word)), lambda k: F.struct(
        k.alias("place"), _node(F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.length(word)))).alias("rest")))).alias("at")
        ).select("own", "at.*")
    left = written(left, "shortened_words")
    one_less = left.join(words.select(_node(word).alias("other")), F.col("rest") == F.col("other")).select("own", "other")
    replaced = left.join(left.withColumnRenamed("own", "other"), ["place", "rest"]).where("own < other").select("own", "other")
    return one_less.unionByName(replaced)


def neighbouring_words(words: DataFrame) -> DataFrame:
    """Rows (word, near, near_n), both ways, for all words (word, n) one edit apart."""
    short, long = words.where(F.length("word") <= LEVELS), words.where(F.length("word") >= LEVELS)
    nodes = trie_neighbours(short).unionByName(long_neighbours(long)).select(
        F.least("own", "other").alias("own"), F.greatest("own", "other").alias("other")).distinct()
    named = lambda side: words.select(_node(F.col("word")).alias(side), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n"))
    # Nodes are hashes, so each pair is checked on its letters.
    pairs = written(nodes.join(named("own"), "own").join(named("other"), "other").where(
        F.levenshtein("own_word", "other_word", 1) == 1), "neighbouring_words")
    return pairs.select(F.col("own_word").alias("word"), F.col("other_word").alias("near"), F.col("other_n").alias("near_n")).union(
        pairs.select("other_word", "own_word", "own_n"))


def roots_of(forms: DataFrame) -> DataFrame:
    """For rows (word, form), the last form that each word leads to. Each join doubles the
    distance; forms grow in frequency, so there are no circles."""
    roots = written(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return roots


def spelling_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for each word of column ``word`` that has
    ``min_length`` or more code points and occurs ``min_count`` times or more.

    n counts its occurrences, and n_near the words one inserted, deleted or replaced code
    point away. Its form is the most frequent of those (ties: the first in code-point
    order) if it occurs at least ``times`` as often, and root is where the forms lead to.
    Null words are passed over, as are other columns; an empty table gives no rows.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counted.where(F.col("n") >= min_count), "frequent_words")
    near = neighbouring_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    formed = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "word_forms")
    roots = roots_of(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
