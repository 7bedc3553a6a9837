"""Co-occurrence counts and correlations between items that share features.

Co-occurring pairs come from a join of ``(feature, item)`` rows on the
feature. A feature with m items makes m² pairs, so the items of a heavy
feature are dealt to blocks of about ``BLOCK_ITEMS`` and every two blocks
meet under a join key of their own: the pairs of one feature spread over
many tasks, and no task holds more than two blocks of it.

Correlations of all pairs, also those that never co-occur, enumerate a
bounded, pre-filtered item set by integer ids (an equi-join on an id range).
Where a threshold or a few chosen items follow, :func:`correlated_pairs` and
:func:`strongest_partners` give the same rows without making all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktext.functions.text import round_significant
from sparktext.operators.ranking import top_k_with_ties
from sparktext.operators.stats import pearson_from_moments
from sparktext.session import materialize

BLOCK_ITEMS = 4096


def mirror(pairs: DataFrame, a: str = "item1", b: str = "item2") -> DataFrame:
    """Add the swapped orientation of every pair row."""
    cols = pairs.columns
    swapped = pairs.select(*[F.col(b).alias(a) if c == a else F.col(a).alias(b) if c == b else F.col(c)
                             for c in cols])
    return pairs.unionByName(swapped)


def meet(left: DataFrame, right: DataFrame, keys: list[str], block: int = BLOCK_ITEMS) -> DataFrame:
    """Every row of ``left`` beside every row of ``right`` with equal ``keys``; column c becomes c1 and c2.

    Both tables have the columns ``keys`` and ``item``, and more if wanted. A
    key with more than ``block`` rows in ``right`` is cut into parts by a hash
    of the item. Left part p and right part q meet under the key (p, q), so
    each row is copied once per part of the other side.
    """
    heavy = (right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > block)
                  .select(*keys, F.ceil(F.col("_rows") / block).alias("_parts")))
    own = F.pmod(F.xxhash64("item"), F.col("_parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))

    def dealt(rows: DataFrame, side: str, p: Column, q: Column) -> DataFrame:
        parts = rows.join(heavy, keys, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1).cast("long")))
        return parts.select(*keys, p.alias("_p"), q.alias("_q"),
                            *[F.col(c).alias(c + side) for c in rows.columns if c not in keys])

    return dealt(left, "1", own, other).join(dealt(right, "2", other, own), [*keys, "_p", "_q"]).drop("_p", "_q")


def pairwise_count(df: DataFrame, item: str, feature: str | list[str], both: bool = False,
                   block: int = BLOCK_ITEMS) -> DataFrame:
    """Number of features shared by each pair of distinct items (each item counted once per feature).

    Returns ``item1 < item2`` rows (binary string order), or both
    orientations with ``both=True``. Only pairs with n >= 1 appear. Null
    items and null features are left out.
    """
    feats = [feature] if isinstance(feature, str) else feature
    rows = df.select(*[F.col(f).alias(f"_f{i}") for i, f in enumerate(feats)], F.col(item).alias("item"))
    rows = rows.dropna().distinct()
    pairs = (meet(rows, rows, rows.columns[:-1], block).where(F.col("item1") < F.col("item2"))
             .groupBy("item1", "item2").agg(F.count(F.lit(1)).alias("n")))
    return mirror(pairs) if both else pairs


def with_ids(items: DataFrame, key: str, name: str = "_id") -> DataFrame:
    """Number the rows of an item table 0..V-1 in key order, by a distributed sort."""
    from sparktext.operators.ranking import global_rank
    ided = global_rank(items, "_rn", F.col(key).asc(), kind="row_number")
    return ided.withColumn(name, (F.col("_rn") - 1).cast("long")).drop("_rn")


def all_pairs(items: DataFrame, key: str) -> DataFrame:
    """Every unordered pair ``(item1 < item2)`` of a bounded item table.

    Each item with id i is expanded to the ids i+1..V-1 and joined back on
    the id (an equi-join), so the output grows as V² only because the result
    itself is V²; no nested-loop product is planned.
    """
    ided = with_ids(items.select(key).distinct(), key)
    v = ided.select(F.count(F.lit(1))).scalar()
    left = ided.select(F.col(key).alias("item1"), "_id").withColumn(
        "_id2", F.explode(F.sequence(F.col("_id") + 1, F.greatest(v - 1, F.col("_id") + 1))))
    left = left.where(F.col("_id2") < v)
    right = ided.select(F.col(key).alias("item2"), F.col("_id").alias("_id2"))
    return left.join(right, "_id2").select("item1", "item2")


def _presence(df: DataFrame, item: str, feature: str, min_rows: int | None) -> tuple[DataFrame, DataFrame, Column]:
    """Distinct (_f, item) rows of the kept items, the features n of each item, and the number of features."""
    rows = df.select(F.col(feature).alias("_f"), F.col(item).alias("item")).where(F.col("item").isNotNull())
    if min_rows is not None:
        keep = rows.groupBy("item").agg(F.count(F.lit(1)).alias("_occ")).where(F.col("_occ") >= min_rows)
        rows = rows.join(keep.select("item"), "item", "left_semi")
    present = materialize(rows.distinct())
    per_item = present.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return present, per_item, present.select(F.countDistinct("_f")).scalar().cast("double")


def _phi(features: Column, shared, n1: str = "n1", n2: str = "n2") -> Column:
    """Phi of two items found in n1 and n2 of all features and together in ``shared``; null on zero variance."""
    a, b = F.col(n1).cast("double"), F.col(n2).cast("double")
    spread = F.sqrt(a * (features - a) * b * (features - b))
    return F.when(spread > 0, (features * shared - a * b) / spread)


def pairwise_phi(df: DataFrame, item: str, feature: str, min_rows: int | None = None,
                 both: bool = True) -> DataFrame:
    """Phi coefficient of item presence across features, for all pairs of kept items.

    ``min_rows`` keeps items with at least that many rows (occurrences, before
    de-duplication). N = distinct features among kept rows;
    ``phi = (N·n_ab − n_a·n_b) / sqrt(n_a(N − n_a)·n_b(N − n_b))``, null on
    zero variance. Pairs that never co-occur (n_ab = 0) are included.
    """
    present, per_item, features = _presence(df, item, feature, min_rows)
    together = pairwise_count(present, "item", "_f").withColumnRenamed("n", "_shared")
    sizes = [per_item.select(F.col("item").alias(f"item{i}"), F.col("n").alias(f"n{i}")) for i in (1, 2)]
    pairs = (all_pairs(per_item, "item").join(together, ["item1", "item2"], "left")
             .join(sizes[0], "item1").join(sizes[1], "item2"))
    out = pairs.select("item1", "item2", _phi(features, F.coalesce("_shared", F.lit(0))).alias("correlation"))
    return mirror(out) if both else out


def correlated_pairs(df: DataFrame, item: str, feature: str, above: float, min_rows: int | None = None,
                     both: bool = True, block: int = BLOCK_ITEMS) -> DataFrame:
    """The rows of :func:`pairwise_phi` with a correlation above ``above`` (0 <= above < 1), without all pairs.

    Items that never co-occur have phi <= 0 and are not made. Of two items
    with odds o1 <= o2 (odds = n / (N − n)) phi is at most sqrt(o1 / o2), so
    odds further apart than a factor 1 / above² rule a pair out. Items are
    classed by the logarithm of their odds, one such factor per class, and
    meet only items of their own and of the next class.
    """
    if not 0 <= above < 1:
        raise ValueError("above must be at least 0 and less than 1")
    present, per_item, features = _presence(df, item, feature, min_rows)
    sized = per_item.where(F.col("n") < features)  # an item in every feature has no correlation
    if above > 0:
        width = -2 * math.log(above) * (1 + 1e-9)  # a little wide, so that rounding excludes no pair
        level = F.floor(F.log(F.col("n") / (features - F.col("n"))) / width)
    else:
        level = F.lit(0).cast("long")
    rows = present.join(sized.withColumn("level", level), "item")
    upper = rows.withColumn("_level", F.explode(F.array("level", F.col("level") - 1)))
    met = meet(rows.withColumn("_level", F.col("level")), upper, ["_f", "_level"], block)
    once = (F.col("level1") < F.col("level2")) | (F.col("item1") < F.col("item2"))
    scored = (met.where(once).groupBy("item1", "item2", "n1", "n2").agg(F.count(F.lit(1)).alias("_shared"))
              .withColumn("correlation", _phi(features, F.col("_shared"))).where(F.col("correlation") > above))
    out = scored.select(F.least("item1", "item2").alias("item1"), F.greatest("item1", "item2").alias("item2"),
                        "correlation")
    return mirror(out) if both else out


def strongest_partners(df: DataFrame, item: str, feature: str, chosen: DataFrame, k: int,
                       min_rows: int | None = None) -> DataFrame:
    """Per item of ``chosen`` (column ``item``, a short list) the k partners of highest phi, ties kept.

    The same rows as ranking :func:`pairwise_phi` (values compared after
    rounding to 12 significant digits), but only the features of the chosen
    items are joined. Partners that never co-occur with an item rank by their
    size alone, the rarest first. They are looked up by size, and only as far
    as they can still reach the first k places.
    """
    present, per_item, features = _presence(df, item, feature, min_rows)
    sized = materialize(per_item.where(F.col("n") < features))
    picked = sized.join(chosen.select("item").distinct(), "item", "left_semi")
    left = present.join(picked, "item").select("_f", F.col("item").alias("item1"), F.col("n").alias("n1"))
    right = present.select("_f", F.col("item").alias("item2"))
    shared = (left.join(right, "_f").where(F.col("item1") != F.col("item2"))
              .groupBy("item1", "n1", "item2").agg(F.count(F.lit(1)).alias("_shared")))
    together = materialize(shared.join(sized.select(F.col("item").alias("item2"), F.col("n").alias("n2")), "item2")
                           .withColumn("correlation", _phi(features, F.col("_shared"))))

    # Lowest value that still enters the first k, where k co-occurring partners exist.
    best = top_k_with_ties(together, ["item1"], "correlation", k, significant=12)
    floor = (best.groupBy("item1").agg(F.count(F.lit(1)).alias("_held"), F.min("correlation").alias("_floor"))
             .where(F.col("_held") >= k).select("item1", "_floor"))
    # Every chosen item beside every size, with the items of that size it never meets.
    listed = picked.agg(F.collect_list(F.struct(F.col("item").alias("item1"), F.col("n").alias("n1")))).scalar()
    sizes = (sized.groupBy(F.col("n").alias("n2")).agg(F.count(F.lit(1)).alias("_items"))
             .select("n2", "_items", F.explode(listed).alias("_c")).select("n2", "_items", "_c.item1", "_c.n1"))
    met = together.groupBy("item1", "n2").agg(F.count(F.lit(1)).alias("_met"))
    free = F.col("_items") - F.coalesce("_met", F.lit(0)) - (F.col("n1") == F.col("n2")).cast("long")
    before = Window.partitionBy("item1").orderBy("n2").rowsBetween(Window.unboundedPreceding, -1)
    reached = (sizes.join(met, ["item1", "n2"], "left").withColumn("_free", free).where(F.col("_free") > 0)
               .withColumn("correlation", _phi(features, F.lit(0))).join(floor, "item1", "left")
               .where(F.col("_floor").isNull()
                      | (round_significant(F.col("correlation"), 12) >= round_significant(F.col("_floor"), 12)))
               .withColumn("_before", F.coalesce(F.sum("_free").over(before), F.lit(0))).where(F.col("_before") < k))
    apart = (reached.join(sized.select(F.col("item").alias("item2"), F.col("n").alias("n2")), "n2")
             .where(F.col("item1") != F.col("item2")).select("item1", "item2", "correlation")
             .join(together.select("item1", "item2"), ["item1", "item2"], "left_anti"))
    rows = together.select("item1", "item2", "correlation").unionByName(apart)
    return top_k_with_ties(rows, ["item1"], "correlation", k, significant=12)


def pairwise_pearson(df: DataFrame, item: str, feature: str, value: str, both: bool = True) -> DataFrame:
    """Pearson correlation of items' value vectors over all features, absent values counted as 0.

    W = number of distinct features; Σxy comes from the self-join on the
    feature (zeros add nothing), Σx and Σx² per item. Every pair of items is
    returned, including pairs with no shared feature.
    """
    v = materialize(df.select(F.col(item).alias("item"), F.col(feature).alias("_f"),
                              F.col(value).cast("double").alias("v")))
    w_count = v.select(F.countDistinct("_f")).scalar()
    mom = v.groupBy("item").agg(F.sum("v").alias("_s"), F.sum(F.col("v") ** 2).alias("_ss"))
    sxy = (meet(v, v, ["_f"]).where(F.col("item1") < F.col("item2"))
           .groupBy("item1", "item2").agg(F.sum(F.col("v1") * F.col("v2")).alias("_sxy")))
    pairs = all_pairs(mom, "item")
    a = mom.select(F.col("item").alias("item1"), F.col("_s").alias("_sx"), F.col("_ss").alias("_sxx"))
    b = mom.select(F.col("item").alias("item2"), F.col("_s").alias("_sy"), F.col("_ss").alias("_syy"))
    j = (pairs.join(sxy, ["item1", "item2"], "left").join(a, "item1").join(b, "item2")
              .withColumn("_sxy", F.coalesce(F.col("_sxy"), F.lit(0.0))))
    r_col = pearson_from_moments(w_count.cast("double"), F.col("_sx"), F.col("_sy"),
                                 F.col("_sxx"), F.col("_syy"), F.col("_sxy"))
    out = j.select("item1", "item2", r_col.alias("correlation"))
    return mirror(out) if both else out


def graph_vertices(edges: DataFrame, a: str = "item1", b: str = "item2") -> DataFrame:
    """Vertex table of an edge table: every distinct endpoint with its degree (edges touching it)."""
    ends = edges.select(F.explode(F.array(F.col(a), F.col(b))).alias("name"))
    return ends.groupBy("name").agg(F.count(F.lit(1)).alias("degree"))
