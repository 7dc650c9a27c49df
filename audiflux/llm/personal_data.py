"""Personal data in texts: identifiers by their form, and terms that give
their owners away.

E-mail and IP addresses, card and phone numbers are found by pattern and
checked (parts up to 255, Luhn digits, digit counts).  They are the protected
entities.  A term that shares texts with an entity discloses it if knowing the
term leaves little doubt about the entity: over the distinct texts of the
corpus, the pointwise mutual information of term and entity is compared with
the entity's own information content.  Terms that carry at least `disclosure`
of it, and share texts with the entity in at least `support` different
contexts, are removed as well, wherever they stand in any text.

Everything is DataFrame expressions.  Positions come from splitting a text
at the matches and adding up the lengths of the pieces; patterns are possessive
and start only where a match can, so long runs of digits or letters take
time in proportion to their length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiflux.session import require_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "term")
#: (pattern, what a text must match to be searched at all)
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", r"[0-9]\.[0-9]"),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,}+", r"[0-9](?:[ -]?[0-9]){11}"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
}
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
_TERM = r"\p{L}[\p{L}\p{N}'-]{2,}+"
#: Up to so many disclosing terms, or texts that hold some, are sent to every task; more are joined by a shuffle.
_SENT = 200_000


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as (start, end, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: F.struct(F.length(g).alias("gap"), f.alias("value")))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    return F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.concat(done["out"], F.array(F.struct(
                (done["at"] + x["gap"]).alias("start"),
                (done["at"] + x["gap"] + F.length(x["value"])).alias("end"), x["value"].alias("value"),
            ))).alias("out"),
        ),
        lambda done: done["out"],
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = F.lit("0246813579")  # the digit sum of twice each digit

    def add(total, i):
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(F.substring(doubled, digit + 1, F.lit(1)).cast("int"))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(_IP_PARTS),
    "card": lambda v: F.when(F.length(_digits(v)).between(12, 19), _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    pattern, needed = PATTERNS[kind]
    good = F.filter(matches(text, pattern), lambda m: _CHECKS[kind](m["value"]))
    ranked = F.transform(good, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value")))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,value:string>>)")
    return F.when(text.rlike(needed), ranked).otherwise(none)


def identifiers(text: Column) -> Column:
    """The checked matches of all patterns as (start, rank of the kind, end, value), by start and kind."""
    return F.array_sort(F.concat(*[_of_kind(text, rank, kind) for rank, kind in enumerate(PATTERNS)]))


def _contexts(reach: int) -> Column:
    """For each identifier of a text, a hash of what stands within `reach` characters of it."""

    def around(m):
        start = F.greatest(m["start"] - reach, F.lit(0))
        near = F.substring("text", start + 1, m["end"] - start + reach)
        return F.struct(m["value"].alias("entity"), F.xxhash64(near).alias("context"))

    return F.transform("found", around)


def _terms(text: Column) -> Column:
    """The different terms of a text, in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0))), F.lower))


def _places(text: Column, terms: Column) -> Column:
    """(start, rank, end) of every occurrence of `terms` in a text."""
    found = F.regexp_extract_all(text, F.lit(_TERM), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, _TERM, -1), 1, F.size(found)), found,
                       lambda g, f: F.struct(F.length(g).alias("gap"), f.alias("value")))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int>>)")

    def step(done, x):
        start = done["at"] + x["gap"]
        end = start + F.length(x["value"])
        place = F.array(F.struct(start.alias("start"), F.lit(4).alias("rank"), end.alias("end")))
        hit = F.array_contains(terms, F.lower(x["value"]))
        return F.struct(end.alias("at"), F.when(hit, F.concat(done["out"], place)).otherwise(done["out"]).alias("out"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda done: done["out"])


def _sent(rows: DataFrame) -> DataFrame | None:
    """`rows` written once, to be sent to every task if there are few; None if there are none."""
    rows = rows.checkpoint()
    count = rows.count()
    return None if count == 0 else F.broadcast(rows) if count <= _SENT else rows


def _document_frequency(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, texts): how many texts each of `terms` stands in.  All words are
    counted, combined map-side, before the terms are picked out."""
    words = texts.select(F.explode(_terms(F.col("text"))).alias("term"))
    return words.groupBy("term").agg(F.count(F.lit(1)).alias("texts")).join(terms, "term", "left_semi")


def _disclosing_terms(rows: DataFrame, found: DataFrame, disclosure: float, support: int) -> DataFrame | None:
    """(term) for every term that discloses an entity, or None if there is none."""
    marked = found.where(F.size("near") > 0).dropDuplicates(["text_hash"])
    mentions = (
        marked.select("text_hash", F.explode("near").alias("x")).select("text_hash", "x.*")
        .groupBy("entity", "text_hash").agg(F.min("context").alias("context")).checkpoint()
    )
    entities = (
        mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_texts"), F.countDistinct("context").alias("contexts"))
        .where(F.col("contexts") >= support).drop("contexts").checkpoint()
    )
    if entities.isEmpty():
        return None
    together = (
        mentions.join(entities, "entity", "left_semi").join(marked.select("text_hash", "terms"), "text_hash")
        .select("entity", "context", F.explode("terms").alias("term"))
        .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"), F.countDistinct("context").alias("contexts"))
        .where(F.col("contexts") >= support).checkpoint()
    )
    distinct = rows.where("text is not null").select("text", F.xxhash64("text").alias("text_hash")).dropDuplicates(["text_hash"])
    frequency = _document_frequency(distinct, together.select("term").distinct())
    total = F.lit(float(max(2, found.select("text_hash").distinct().count())))
    information = F.log(total / F.col("entity_texts"))
    mutual = F.log(total * F.col("both") / (F.col("texts") * F.col("entity_texts")))
    telling = together.join(frequency, "term").join(entities, "entity").where(mutual >= disclosure * information)
    return _sent(telling.select("term").distinct())


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 60,
                       disclosure: float = 0.8, support: int = 3) -> DataFrame:
    """(id_col, text_hash, spans): a row for each row of `docs`.

    spans has (start, rank, end) by start and then rank, the place in KINDS;
    positions count code points and exclude the end.  Null texts have none.
    text_hash tells rows with equal ids apart."""
    require_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (
        rows.withColumn("found", F.when(F.col("text").rlike("[0-9@]"), identifiers(F.col("text"))))
        .select("id", F.xxhash64("text").alias("text_hash"), "found", F.when(F.size("found") > 0, _contexts(reach)).alias("near"),
                F.when(F.size("found") > 0, _terms(_without(F.col("text"), F.col("found")))).alias("terms"))
        .checkpoint()
    )
    spans = F.transform(F.coalesce("found", F.array()), lambda m: F.struct(m["start"], m["rank"], m["end"]))
    base = found.select("id", "text_hash", spans.cast("array<struct<start:int,rank:int,end:int>>").alias("spans"))
    telling = _disclosing_terms(rows, found, disclosure, support)
    if telling is None:
        return base.withColumnRenamed("id", id_col)
    hashed = rows.where("text is not null").withColumn("text_hash", F.xxhash64("text"))
    held = _sent(
        hashed.select("id", "text_hash", F.explode(_terms(F.col("text"))).alias("term")).join(telling, "term", "left_semi")
        .groupBy("id", "text_hash").agg(F.collect_set("term").alias("held")).withColumnsRenamed({"id": "i", "text_hash": "h"})
    )
    if held is None:
        return base.withColumnRenamed("id", id_col)
    placed = (
        hashed.join(held, hashed["id"].eqNullSafe(held["i"]) & (hashed["text_hash"] == held["h"]))
        .select("i", "h", _places(F.col("text"), F.col("held")).alias("places")).dropDuplicates(["i", "h"])
    )
    joined = base.join(placed, base["id"].eqNullSafe(placed["i"]) & (base["text_hash"] == placed["h"]), "left")
    free = F.filter("places", lambda t: ~F.exists("spans", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    both = F.array_sort(F.concat("spans", F.coalesce(free, F.slice("spans", 1, 0))))
    return joined.select(F.col("id").alias(id_col), "text_hash", both.alias("spans"))


def _replaced(text: Column, spans: Column, tag: Callable[[Column], Column]) -> Column:
    """The text with `tag` of each span in its place; of overlapping spans, of the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done, s):
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), tag(s))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    return F.aggregate(spans, start, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))


def _without(text: Column, spans: Column) -> Column:
    return _replaced(text, spans, lambda s: F.lit(" "))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each identifier replaced by its kind in angle brackets and
    disclosing terms removed.  Of overlapping spans the first names the kind."""
    tags = F.array(*[F.lit(f"<{k}>" if k != "term" else "") for k in KINDS])
    whole = _replaced(text, spans, lambda s: F.get(tags, s["rank"]))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` with the same rows and columns, its texts sanitised."""
    found = find_personal_data(docs, id_col, text_col, **options).where(F.size("spans") > 0).distinct()
    found = found.select(F.struct(F.col(id_col).alias("id"), F.col("text_hash").alias("hash"), "spans").alias("personal"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text, spans = F.col(f"doc.`{text_col}`"), F.col("personal.spans")
    joined = rows.join(found, F.col(f"doc.`{id_col}`").eqNullSafe(F.col("personal.id")) & (F.xxhash64(text) == F.col("personal.hash")), "left")
    clean = F.when(spans.isNotNull(), sanitise(text, spans)).otherwise(text)
    return joined.select(*[clean.alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
