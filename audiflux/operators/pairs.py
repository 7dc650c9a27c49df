"""Exact statistics of segment pairs, found through their rarer visitors.

Pairs are found where segments meet at a visitor, so a busy visitor would bring
together every pair of the segments that hold it.  Each segment's most common
visitors are therefore left out of the search, as many as a wanted pair can
spare: of n shared visitors, at least one lies outside any n - 1.  They are
looked up afterwards, for the pairs found.  The segments of a busy visitor that
is still needed are cut into blocks, and every two blocks meet in a group of
their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiflux.operators.membership import membership_pairs
from audiflux.session import work_folder
from audiflux.sinks.tables import written

#: Most segments of one visitor that meet in one group.
BLOCK = 2000
#: Visitors held by at most so many segments give the first estimate of a segment's best partners.
RARE = 50
#: Most common visitors of a segment that are looked up rather than searched.
LOOKED_UP = 8


def _saved(df: DataFrame) -> DataFrame:
    """`df` written once to shared storage, for several later steps."""
    return written(df, work_folder(df.sparkSession, "segment-pairs"))


def _memberships(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, names).  `members` holds distinct (v, seg) with `degree`, the
    number of segments that hold v; written once, since every step reads it.

    Visitors and segments are numbered, as the steps move several times more rows
    than there are memberships.  `names` has the id of every segment number; the
    numbers sort like the ids."""
    held = membership_pairs(segments, visitor="v", segment="seg").distinct()
    number = F.monotonically_increasing_id()
    visitors = _saved(held.groupBy("v").agg(F.count(F.lit(1)).alias("degree")).withColumn("visitor", number))
    ids = segments.where(F.col("id").isNotNull()).select(F.col("id").alias("name")).distinct()
    names = _saved(ids.orderBy("name").withColumn("seg", number)).hint("merge")
    numbered = held.withColumnRenamed("seg", "name").join(visitors.hint("merge"), "v").join(names, "name")
    return _saved(numbered.select(F.col("visitor").alias("v"), "seg", "degree")), names


def _named(df: DataFrame, names: DataFrame, **columns: str) -> DataFrame:
    """`df` with the segment numbers in the given columns replaced by ids, under new names."""
    for number, name in columns.items():
        df = df.join(names.select(F.col("seg").alias(number), F.col("name").alias(name)), number).drop(number)
    return df


def _sizes(members: DataFrame, segment: str, size: str) -> DataFrame:
    return members.groupBy(F.col("seg").alias(segment)).agg(F.count(F.lit(1)).alias(size))


def _meetings(left: DataFrame, right: DataFrame, block: int) -> DataFrame:
    """(a, b) for each visitor that segment a has in `left` and b in `right`."""
    blocks = F.ceil(F.col("degree") / block).cast("int")

    def cut(rows: DataFrame, segment: str, own: str, other: str) -> DataFrame:
        return rows.select("v", F.col("seg").alias(segment), F.pmod(F.xxhash64("seg"), blocks).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), blocks - 1)).alias(other))

    return cut(left, "a", "i", "j").join(cut(right, "b", "j", "i"), ["v", "i", "j"]).select("a", "b")


def _counted(meetings: DataFrame) -> DataFrame:
    return meetings.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def _look_up(pairs: DataFrame, visitors: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b, 1) for each of a's `visitors` that b has in `members`."""
    return (
        pairs.select("a", "b").join(visitors.select(F.col("seg").alias("a"), "v"), "a")
        .join(members.select(F.col("seg").alias("b"), "v"), ["b", "v"])
        .select("a", "b", F.lit(1).cast("long").alias("shared"))
    )


def _top_k(df: DataFrame, group: str, order, k: int) -> DataFrame:
    """The first `k` rows per `group` by `order`, with their rank.  Spark keeps
    only `k` rows per group of each task before it shuffles."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)


def _most_common(members: DataFrame, k: int) -> DataFrame:
    """Each segment's `k` visitors held by most segments, with their rank."""
    return _top_k(members, "seg", [F.desc("degree"), F.desc("v")], k)


def segment_overlap(segments: DataFrame, min_shared: int = 5, block: int = BLOCK) -> DataFrame:
    """Pairs of segments sharing at least `min_shared` distinct visitors,
    with the shared count and Jaccard similarity."""
    members, names = _memberships(segments)
    sizes = _sizes(members, "seg", "n").where(F.col("n") >= min_shared)
    members = members.join(sizes, "seg", "left_semi")
    common = _saved(_most_common(members, min_shared - 1).drop("rank"))
    searched = members.join(common, ["seg", "v"], "left_anti")
    found = _saved(_counted(_meetings(searched, searched, block).where(F.col("a") < F.col("b"))))

    visitor = F.struct("degree", "v")
    lists = sizes.join(common.groupBy("seg").agg(F.collect_list(visitor).alias("c")), "seg", "left").select(
        "seg", "n", F.coalesce("c", F.array().cast("array<struct<degree:bigint,v:bigint>>")).alias("c"))
    la, lb = (lists.select(F.col("seg").alias(s), F.col("n").alias(f"n{s}"), F.col("c").alias(f"c{s}")) for s in "ab")

    def open_in(other: str, own: str):
        """Common visitors of one segment that the other may hold as a rarer one."""
        return F.transform(F.filter(f"c{own}", lambda x: x < F.array_min(f"c{other}")),
                           lambda x: F.struct(F.col(other).alias("seg"), x["v"].alias("v")))

    pairs = (
        found.join(la, "a").join(lb, "b")
        .withColumn("shared", F.col("shared") + F.size(F.array_intersect("ca", "cb")))
        .withColumn("open", F.concat(open_in("b", "a"), open_in("a", "b")))
        .where(F.col("shared") + F.size("open") >= min_shared)
        .select("a", "b", "na", "nb", "shared", F.explode_outer("open").alias("o"))
        .select("a", "b", "na", "nb", "shared", "o.seg", "o.v")
    )
    shared = (
        pairs.join(searched.select("seg", "v", F.lit(1).alias("held")), ["seg", "v"], "left")
        .groupBy("a", "b", "na", "nb", "shared").agg(F.count("held").alias("held"))
        .withColumn("shared", F.col("shared") + F.col("held")).where(F.col("shared") >= min_shared)
    )
    return _named(shared, names, a="seg_a", b="seg_b").select("seg_a", "seg_b", "shared",
                                                              (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"))


def segment_containment(segments: DataFrame, block: int = BLOCK) -> DataFrame:
    """Ordered pairs (sub, super) of distinct segments where every visitor
    of the non-empty sub is also in super.

    A super holds the sub's rarest visitor, so only the segments of that one are
    compared: first by size and by 256 bits that the visitors set, then in full."""
    # Judging by packed sizes, Spark would else send whole tables through the driver
    members, names = _memberships(segments)
    members = members.hint("merge")
    bit = F.pmod(F.xxhash64("v"), F.lit(256)).cast("int")
    bits = [F.bit_or(F.when(F.floor(bit / 64) == w, F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)).otherwise(0)).alias(f"bits{w}")
            for w in range(4)]
    rarest = F.min(F.struct("degree", "v")).alias("rarest")
    sketches = _saved(members.groupBy("seg").agg(F.count(F.lit(1)).alias("n"), rarest, *bits))
    subs = sketches.select("seg", "rarest.v", "rarest.degree").hint("merge")
    sub, sup = sketches.alias("sub").hint("merge"), sketches.alias("sup").hint("merge")
    fits = F.col("sub.n") <= F.col("sup.n")
    for w in range(4):
        fits &= F.col(f"sub.bits{w}").bitwiseAND(F.bitwise_not(f"sup.bits{w}")) == 0
    likely = _saved(
        _meetings(subs, members, block).where(F.col("a") != F.col("b"))
        .join(sub, F.col("a") == F.col("sub.seg")).join(sup, F.col("b") == F.col("sup.seg")).where(fits)
        .select("a", "b", F.col("sub.n").alias("na"), F.col("sup.n").alias("nb"))
    ).hint("merge")
    shared = _look_up(likely, members, members).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    inside = likely.join(shared, ["a", "b"]).where(F.col("shared") == F.col("na"))
    return _named(inside, names, a="sub_id", b="super_id").select(
        "sub_id", "super_id", F.col("na").alias("sub_visitors"), F.col("nb").alias("super_visitors"))


def segment_cooccurrence_top(segments: DataFrame, k: int = 5, block: int = BLOCK, rare: int = RARE) -> DataFrame:
    """For each segment, the `k` other segments sharing the most visitors
    (ties by id).

    Rare visitors alone show at least how many visitors the k-th best partner
    shares, hence how many common visitors the search can leave out; one always
    can be.  Partners that share only that one tie, so the smallest ids among its
    segments suffice.

    A pair found lacks only the visitors that both segments leave out.  Few pairs
    have any, and most others share fewer than the k-th best partner."""
    members, names = _memberships(segments)
    best = [F.desc("shared"), F.col("b")]
    uncommon = members.where(F.col("degree") <= rare)
    sure = _counted(_meetings(uncommon, uncommon, block).where(F.col("a") < F.col("b"))).where(F.col("shared") > 1)
    least = _top_k(sure.selectExpr("stack(2, a, b, b, a) AS (a, b)", "shared"), "a", best, k).where(F.col("rank") == k)
    # Judging by packed sizes, Spark would else send this table through the driver
    common = _saved(
        _most_common(members, LOOKED_UP).join(least.select(F.col("a").alias("seg"), F.col("shared").alias("least")), "seg", "left")
        .where(F.col("rank") <= F.coalesce(F.col("least") - 1, F.lit(1))).select("seg", "v", "degree", "rank", "least")
    ).hint("merge")
    searched = _saved(members.join(common, ["seg", "v"], "left_anti"))
    first = _top_k(members.select("v", F.col("seg").alias("b")), "v", [F.col("b")], k + 1).drop("rank")
    tied = common.where(F.col("rank") == 1).select(F.col("seg").alias("a"), "v").join(first, "v").where(F.col("a") != F.col("b"))
    met = _meetings(searched, searched, block).where(F.col("a") < F.col("b")).unionByName(_meetings(searched, common, block))
    found = (
        met.withColumn("met", F.lit(1)).unionByName(tied.select("a", "b", F.lit(0).alias("met")))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("met").alias("shared"))
    )
    bit = F.call_function("shiftleft", F.lit(1), F.pmod(F.xxhash64("v"), F.lit(32)).cast("int"))
    # One short row for each segment: hashing these spares sorting all pairs
    left_out = common.groupBy("seg").agg(F.max("least").alias("least"), F.bit_or(bit).alias("bits")).hint("shuffle_hash")
    for s in "ab":
        found = found.join(left_out.select(F.col("seg").alias(s), F.col("least").alias(f"least_{s}"), F.col("bits").alias(f"bits_{s}")), s)
    pairs = _saved(
        found.selectExpr("stack(2, a, b, least_a, b, a, least_b) AS (a, b, least)", "shared", "bits_a & bits_b <> 0 AS open")
        .where(F.col("open") | (F.col("shared") >= F.coalesce("least", F.lit(1)))).select("a", "b", "shared", "open")
    )
    more = _look_up(pairs.where("open"), common, common)
    exact = pairs.drop("open").unionByName(more).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    return _named(_top_k(exact, "a", best, k), names, a="id", b="other_id").select(
        "id", F.col("rank").cast("int").alias("rank"), "other_id", "shared")
