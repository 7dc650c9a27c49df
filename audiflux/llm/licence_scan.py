"""Licences and licence notices in texts, by the Dice coefficient of word
bigrams.

The passages of a text are its lines, its paragraphs, the text itself, and
stretches of any place and length that share many bigrams with a template, such
as a licence of several paragraphs above code or a notice inside a sentence.
With a Dice coefficient of at least t, neither of two sets is more than
(2 - t) / t times as large as the other.  The same bound holds here for the
numbers of words: a template is listed under each number of words that may
match it, and a passage meets only the templates listed under its own number,
by an equality join with a small table.  Bigrams are formed for those alone.
Everything is DataFrame expressions."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiflux.llm.licence_templates import TEMPLATES

_OTHER = r"[^\p{L}\p{N}\n]+"


def _template_words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def _bigrams(words: Column) -> Column:
    """The distinct pairs of neighbours; the last word is paired with nothing."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(pairs))


def _stretches(words: Column, pairs: Column, template: list[str], similarity: float) -> Column:
    """Stretches of a text that are dense in the template's bigrams.

    A shared bigram counts 2 - similarity and any other -similarity, so a
    stretch resembles the template if its sum is high enough.  A stretch ends at
    its highest sum, once the sum has fallen by more than a resembling passage
    allows or as many bigrams are shared as the template has."""
    distinct = sorted({f"{a} {b}" for a, b in zip(template, template[1:], strict=False)})
    expected = F.split(F.lit("\n".join(distinct)), "\n")
    need = math.ceil(len(distinct) * similarity / (2 - similarity) - 1e-9)
    fall = len(distinct) * (2 - 2 * similarity)
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    names = ("at", "start", "end", "hits", "sum", "peak", "out")

    def state(*values):
        return F.struct(*[v.alias(n) for n, v in zip(names, values, strict=True)])

    def closed(s):
        return F.when(s["hits"] >= need, F.concat(s["out"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))).otherwise(s["out"])

    def step(s, pair):
        at, zero = s["at"] + 1, F.lit(0.0)
        total = s["sum"] + (2 - similarity)
        top = total >= s["peak"]
        first = F.when(s["hits"] == 0, s["at"]).otherwise(s["start"])
        hit = state(at, first, F.when(top, at).otherwise(s["end"]), s["hits"] + 1, total, F.greatest(total, s["peak"]), s["out"])
        less = s["sum"] - similarity
        over = (s["hits"] >= len(template) - 1) | (less < 0) | (less < s["peak"] - fall)
        ended = state(at, at, at, F.lit(0), zero, zero, closed(s))
        miss = state(at, s["start"], s["end"], s["hits"], less, s["peak"], s["out"])
        full = s["hits"] >= len(template) - 1
        fresh = state(at, s["at"], at, F.lit(1), F.lit(2 - similarity), F.lit(2 - similarity), closed(s))
        shared = F.array_contains(expected, pair)
        return F.when(shared & full, fresh).when(shared, hit).when(over, ended).otherwise(miss)

    start = state(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0.0), F.lit(0.0), none)
    found = F.aggregate(pairs, start, step, closed)
    passages = F.transform(found, lambda x: F.array_join(F.slice(words, x["start"] + 1, x["end"] - x["start"] + 1), " "))
    return F.when(F.size(F.array_intersect(pairs, expected)) >= need, passages).otherwise(F.expr("cast(array() as array<string>)"))


def _telling(templates: list[list[str]], similarity: float) -> Column:
    """Bigrams of which every passage that resembles a template has one; long ones, as they are rarer."""
    out = set()
    for words in templates:
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}, key=lambda p: (-len(p), p))
        out.update(pairs[: len(pairs) - math.ceil(len(pairs) * similarity / (2 - similarity) - 1e-9) + 1])
    return F.split(F.lit("\n".join(sorted(out))), "\n")


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(id_col, licence, similarity, passages): a row for each id and licence
    with a passage that resembles one of the licence's texts.

    similarity is the best Dice coefficient and passages counts the different
    passages.  Words are compared without case and punctuation.  `templates`
    is a short list kept with the program; a template needs two words.  Null
    and empty texts hold no licence, and repeated rows add nothing."""
    spark = docs.sparkSession
    known = [(n, name, _template_words(t)) for n, (name, t) in enumerate(templates or TEMPLATES)]
    reach = (2 - similarity) / similarity
    sizes = [(s, n) for n, _, w in known if len(w) > 1
             for s in range(max(2, math.ceil(len(w) / reach - 1e-9)), math.floor(len(w) * reach + 1e-9) + 1)]
    by_size = spark.createDataFrame(sizes, "size int, template int")
    texts = spark.createDataFrame(known, "template int, licence string, template_words array<string>")
    texts = texts.select("template", "licence", _bigrams(F.col("template_words")).alias("expected"))

    letters = F.regexp_replace(F.lower(F.replace(F.col(text_col), F.lit("\r\n"), F.lit("\n"))), _OTHER, " ")
    plain = F.regexp_replace(letters, r" ?\n ?", "\n").alias("plain")
    long_enough = [w for _, _, w in known if len(w) > 1]
    words = F.split(F.trim(F.regexp_replace("plain", r"\n+", " ")), " ")
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    passages = F.concat(
        F.split("plain", r"\n"),
        F.transform(F.split("plain", r"\n{2,}"), lambda p: F.replace(p, F.lit("\n"), F.lit(" "))),
        F.array(F.array_join("words", " ")),
        F.when(F.arrays_overlap("pairs", _telling(long_enough, similarity)),
               F.concat(*[_stretches(F.col("words"), F.col("pairs"), w, similarity) for w in long_enough]))
        .otherwise(F.expr("cast(array() as array<string>)")),
    )
    spaces = F.length("passage") - F.length(F.replace("passage", F.lit(" "), F.lit("")))
    # explode keeps what it is given from being evaluated again wherever its result is used
    sized = (
        docs.select(F.col(id_col).alias("id"), plain).where("plain is not null")
        .select("id", "plain", F.explode(F.array(words)).alias("words"))
        .select("id", "plain", "words", F.explode(F.array(pairs)).alias("pairs"))
        .select("id", F.explode(F.array_distinct(passages)).alias("passage"))
        .select("id", F.explode(F.array(F.trim("passage"))).alias("passage")).withColumn("size", spaces + 1)
        .join(F.broadcast(by_size.groupBy("size").agg(F.collect_list("template").alias("templates"))), "size")
        .select("id", F.explode(F.array(_bigrams(F.split("passage", " ")))).alias("bigrams"), "templates")
    )
    dice = 2.0 * F.size(F.array_intersect("bigrams", "expected")) / (F.size("bigrams") + F.size("expected"))
    found = (
        sized.select("id", "bigrams", F.explode("templates").alias("template"))
        .join(F.broadcast(texts), "template")
        .select("id", "licence", "bigrams", F.explode(F.filter(F.array(dice), lambda d: d >= similarity)).alias("dice"))
    )
    best = found.withColumn("bigrams", F.array_sort("bigrams")).groupBy("id", "licence", "bigrams").agg(F.max("dice").alias("dice"))
    return best.groupBy("id", "licence").agg(
        F.max("dice").alias("similarity"), F.count(F.lit(1)).alias("passages")
    ).withColumnRenamed("id", id_col)
