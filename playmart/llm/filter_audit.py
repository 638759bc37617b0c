"""How the filters of a text corpus interact.

Filters are applied one after the other, so what each removes depends on its
place.  Every row gets the combination of filters that it fails, as bits.  Counts
by combination then say what any order of the filters would do, without running
it: a filter removes the rows that fail it and none before it.

Repeated texts are found by an existential self-join: a row fails if any row has
the same hash, exactly the same text and a smaller id.  Only rows whose hash
occurs twice take part, and per text one row with its smallest id stands for all
copies, so neither the shuffle nor a join's groups grow with a text's copies.

Defined results: a null text is an empty one.  Rows that repeat an id count one
by one and are no copies of each other.  A row without an id is never a copy.
Rows without a part belong to the part named by an empty text.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import let

LEAST_WORDS = 50
#: Percent of a text's words that must differ, and of its characters that may be capitals.
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
_WORD = r"[^\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Filters in the order of their bits; the last is the one for repeated texts.
FILTERS = "ABCDE"


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails on its own: short, repetitive, shouting, or with symbols of markup."""
    bit = lambda fails, n: F.when(fails, 1 << n).otherwise(0)
    words = let(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different")))
    by_words = let(words, lambda w: bit(w["all"] < LEAST_WORDS, 0) + bit(100 * w["different"] < LEAST_DISTINCT * w["all"], 1))
    capitals = F.octet_length(text) - F.octet_length(F.translate(text, _CAPITALS, ""))
    return by_words + bit(100 * capitals > MOST_CAPITALS * F.length(text), 2) + bit(text.rlike("[#$%&*|]"), 3)


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text a row with a smaller id has as well, with the text's ``hash`` in its place."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    hashed = docs.select(others.alias("row"), F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    # Keys come back as aggregates, so each join deals both sides anew and Spark can split a frequent one.
    often = hashed.select("hash").groupBy("hash").agg(F.min("hash").alias("key"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    again = hashed.join(often, F.col("hash") == F.col("key"), "left_semi")
    first = again.groupBy(F.col("text").alias("same_text")).agg(F.min("hash").alias("same_hash"), F.min("id").alias("smallest"))
    earlier = (F.col("hash") == F.col("same_hash")) & (F.col("text") == F.col("same_text")) & (F.col("smallest") < F.col("id"))
    return again.join(first, earlier, "left_semi").select("row.*", "hash")


def order_effects(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every order of the filters does, for rows (part, failed, n, good, toxic) counted by the bits they fail.

    One row per part, order and step: rows kept after the step and removed by it,
    rows that fail its filter but were removed earlier, rows that fail no other
    filter, good and toxic rows removed, and the filter's removed rows summed over
    all orders.
    """
    orders = ["".join(o) for o in permutations(filters)]
    groups = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("groups"))
    bits = F.lit([1 << i for i in range(len(filters))])
    own = F.transform(F.sequence(F.lit(1), F.lit(len(filters))), lambda i: F.element_at(bits, F.instr(F.lit(filters), F.substring("filter_order", i, F.lit(1)))))
    steps = groups.select("part", "groups", F.explode(F.lit(orders)).alias("filter_order")).select("*", F.posexplode(own).alias("before", "own"))
    marked = steps.withColumn("step", F.col("before") + 1).withColumn("earlier", F.aggregate(F.slice(own, F.lit(1), F.col("before")), F.lit(0), lambda a, b: a + b))
    fails = lambda g: g["failed"].bitwiseAND(F.col("own")) != 0
    passed = lambda g: g["failed"].bitwiseAND(F.col("earlier")) == 0

    def total(of: str, which) -> Column:
        return F.aggregate(F.filter("groups", which), F.lit(0).cast("long"), lambda n, g: n + g[of])

    # Of k filters that a row fails, each comes first in one of k orders.
    share = lambda g: g["n"] * (F.lit(factorial(len(filters))) / F.bit_count(g["failed"])).cast("long")
    return marked.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda g: passed(g) & ~fails(g)).alias("kept"),
        total("n", lambda g: passed(g) & fails(g)).alias("removed"),
        total("n", lambda g: ~passed(g) & fails(g)).alias("redundant"),
        total("n", lambda g: g["failed"] == F.col("own")).alias("unique_fails"),
        total("good", lambda g: passed(g) & fails(g)).alias("good_lost"),
        total("toxic", lambda g: passed(g) & fails(g)).alias("toxic_lost"),
        F.aggregate(F.filter("groups", fails), F.lit(0).cast("long"), lambda n, g: n + share(g)).alias("shapley"),
    )


def audit(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """The effects of every order of the five filters on ``docs`` (doc_id, text and ``part_col``), by part."""
    text, part = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    rows = docs.select("doc_id", "text", part_col)
    repeated = copies(rows).select("doc_id", "hash", part, F.lit(1 << FILTERS.index("E")).alias("failed"), F.lit(0).alias("n"))
    failed = rows.select("doc_id", F.xxhash64(text).alias("hash"), part, text_failures(text).alias("failed"), F.lit(1).alias("n")).unionByName(repeated)
    combined = failed.groupBy("doc_id", "hash", "part").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    known = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    labelled = combined.join(known, F.col("doc_id") == F.col("of"), "left")
    sums = [F.sum(F.col("n") * F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("good", "toxic")]
    return order_effects(labelled.groupBy("part", "failed").agg(F.sum("n").alias("n"), *sums))


def audited_documents(spark, data_dir: str) -> DataFrame:
    """What each order of the quality filters would remove from every source."""
    return audit(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


AUDIT_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text, coalesce(source, '') AS part FROM documents
), words AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w, min(doc_id) OVER (PARTITION BY text) AS smallest FROM docs
), fails AS (
    SELECT part, doc_id, [
        len(w) < 50,
        100 * len(list_distinct(w)) < 65 * len(w),
        100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        coalesce(smallest < doc_id, false)
    ] AS f, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM words LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
    SELECT part, doc_id, good, toxic, filter_order, step, f[instr('ABCDE', filter_order[step])] AS own,
        len(list_filter(range(1, step), lambda i: f[instr('ABCDE', filter_order[i])])) > 0 AS gone,
        len(list_filter(f, lambda x: x)) AS failed
    FROM fails, orders, (SELECT unnest(range(1, 6)) AS step)
), counted AS (
    SELECT part, filter_order, CAST(step AS INTEGER) AS step, count_if(NOT gone AND NOT own) AS kept, count_if(NOT gone AND own) AS removed,
        count_if(gone AND own) AS redundant, count_if(own AND failed = 1) AS unique_fails,
        count_if(NOT gone AND own AND good) AS good_lost, count_if(NOT gone AND own AND toxic) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT *, CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley FROM counted
"""
