"""Drawing documents so that domains, languages and sources reach target weights.

A token budget is divided down a tree of domains, their languages and their
sources. A branch that has too little text gives the rest of its share to its
siblings, and only what they can't use goes to the branches above. Each source
then contributes whole epochs of its documents and a prefix of one more, in a
seeded order. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm.state import saved

LEVELS = ["domain", "lang", "source"]
#: Shares of siblings; a name that is missing counts 1.
WEIGHTS = {"lang": {"en": 4.0, "de": 1.5, "fr": 1.5, "es": 1.0}}
#: Tokens drawn, as a share of those there are.
BUDGET = 0.9
#: A source is drawn so many times at most.
EPOCHS = 3
SEED = 20_240
#: UTF-8 bytes per token, about; close enough to share a budget in any script without encoding the texts.
TOKEN_BYTES = 4
#: Leaves up to this number are sent to every task; more are joined by shuffling.
FEW_LEAVES = 20_000
#: Order keys are summed in 2**12 ranges, so that a source of any size spreads over tasks.
RANGE_BITS = 12


def domain_of(source: Column) -> Column:
    """A source's domain: its name up to the first digit, dot, dash, underscore or slash."""
    return F.regexp_extract(source, r"^[^0-9._/\-]*", 0)


def _leaves(docs: DataFrame) -> DataFrame:
    """The documents' ids and tree positions, with their length in tokens; a null name is ``''``."""
    tokens = F.coalesce(F.ceil(F.octet_length("text") / TOKEN_BYTES), F.lit(0)).cast("long")
    names = [F.coalesce(c, F.lit("")).alias(n) for n, c in zip(LEVELS, (domain_of(docs.source), docs.lang, docs.source))]
    return docs.select("doc_id", *names, tokens.alias("n_tokens"))


def budgets(leaves: DataFrame, total: float, weights: dict[str, dict[str, float]], epochs: int) -> DataFrame:
    """Tokens to draw from each leaf, given what it has (``available``).

    Siblings fill up like connected vessels: each gets its weight times one
    common level, or all it has. With the siblings in order of the level at
    which they run dry, that level is the highest that any prefix of dry ones
    leaves to the rest.
    """
    tree = leaves.withColumn("most", F.col("available") * epochs)
    given = tree.select(F.lit(float(total)).alias("budget")).limit(1)
    for depth, level in enumerate(LEVELS):
        parent = LEVELS[:depth]
        known = weights.get(level, {})
        own = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))[F.col(level)] if known else F.lit(None).cast("double")
        nodes = tree.groupBy(*parent, level).agg(F.sum("most").alias("most")).withColumn("weight", F.coalesce(own, F.lit(1.0)))
        nodes = nodes.where("weight > 0 and most > 0").withColumn("dry_at", F.col("most") / F.col("weight"))
        nodes = nodes.join(given, parent) if parent else nodes.withColumn("budget", F.lit(float(total)))
        order = Window.partitionBy(*parent).orderBy("dry_at", level)
        drained = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("budget") - drained) / rest)
        common = F.max("level").over(Window.partitionBy(*parent))
        given = nodes.select(*parent, level, F.least(F.col("most").cast("double"), common * F.col("weight")).alias("budget"))
    return given


def _order(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def plan(docs: DataFrame, share: float = BUDGET, weights: dict[str, dict[str, float]] = WEIGHTS, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """How each leaf is drawn: ``whole`` epochs, then documents up to ``last`` in the order of the next."""
    rows = saved(_leaves(docs))
    leaves = saved(rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available")).where("available > 0"))
    total = leaves.agg(F.sum("available")).first()[0] or 0
    drawn = leaves.join(budgets(leaves, total * share, weights, epochs), LEVELS)
    # A budget that misses a whole number of epochs by rounding alone counts as that number.
    whole = F.floor(F.col("budget") / F.col("available") + 1e-9)
    drawn = drawn.select(*LEVELS, "budget", whole.alias("whole"), F.greatest(F.lit(0.0), F.col("budget") - whole * F.col("available")).alias("rest"))
    drawn = saved(drawn)
    keyed = rows.join(_small(drawn, leaves), LEVELS).withColumn("key", _order(F.col("whole"), seed))
    keyed = keyed.withColumn("part", F.shiftright("key", 64 - RANGE_BITS)).select(*LEVELS, "doc_id", "n_tokens", "rest", "key", "part")
    sums = keyed.groupBy(*LEVELS, "part", "rest").agg(F.sum("n_tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("part"))
    crossed = sums.withColumn("upto", upto).where("upto > rest").groupBy(*LEVELS).agg(F.min(F.struct("part", (F.col("upto") - F.col("tokens")).alias("before"))).alias("cut"))
    crossed = crossed.select(*LEVELS, "cut.*")
    inside = keyed.join(_small(crossed, leaves), [*LEVELS, "part"])
    running = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy("key"))
    fitting = inside.withColumn("running", running).groupBy(*LEVELS).agg(F.max(F.when(F.col("running") <= F.col("rest"), F.col("key"))).alias("key"))
    # If nothing fits in the range that is cut, the ranges below it are drawn whole.
    below = F.when(F.col("part") > -(1 << RANGE_BITS - 1), F.shiftleft("part", 64 - RANGE_BITS) - 1)
    cuts = crossed.join(fitting, LEVELS).select(*LEVELS, F.coalesce("key", below, F.lit(-(2**63))).alias("last"))
    return saved(drawn.join(cuts, LEVELS, "left"))


def _small(few: DataFrame, leaves: DataFrame) -> DataFrame:
    """A table with a row per leaf, sent to every task if the leaves are counted and few."""
    return F.broadcast(few) if leaves.count() <= FEW_LEAVES else few


def draw_once(docs: DataFrame, share: float = BUDGET, weights: dict[str, dict[str, float]] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The documents drawn in a single epoch, unchanged."""
    return _drawn(docs, share, weights, 1, seed).select(docs.columns)


def draw(docs: DataFrame, share: float = BUDGET, weights: dict[str, dict[str, float]] = WEIGHTS, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """The documents drawn, with all their columns and the number of the ``epoch``, from 0.

    Documents are drawn whole, as long as the source's budget holds them. Rows
    that repeat an id are drawn together. Null names are a branch of their own;
    sources without text give nothing. A column that is called ``epoch`` already
    is replaced.
    """
    drawn = _drawn(docs, share, weights, epochs, seed)
    return drawn.select(*(c for c in docs.columns if c != "epoch"), F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))


def _drawn(docs: DataFrame, share: float, weights: dict[str, dict[str, float]], epochs: int, seed: int) -> DataFrame:
    """The documents drawn, with the number of ``_times``."""
    leaves = plan(docs, share, weights, epochs, seed)
    leaves = leaves.select(*(F.col(c).alias(f"_{c}") for c in LEVELS), F.col("whole").alias("_whole"), F.col("last").alias("_last"))
    same = [F.coalesce(c, F.lit("")) == F.col(f"_{n}") for n, c in zip(LEVELS, (domain_of(docs.source), docs.lang, docs.source))]
    joined = docs.join(_small(leaves, leaves), same)
    # Without a cut, the budget ends between epochs or holds the source whole.
    times = F.col("_whole") + F.when(_order(F.col("_whole"), seed) <= F.col("_last"), 1).otherwise(0)
    return joined.withColumn("_times", times.cast("int")).where("_times > 0")


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a training run reads, and in which epochs, under the target weights."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return draw(docs).select("doc_id", domain_of(F.col("source")).alias("domain"), "lang", "source", "epoch")
