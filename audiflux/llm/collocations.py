"""Phrases whose words occur together far more often than chance, found in a
weighted de Bruijn graph of the corpus.

The graph's edges are phrases of `max_words` words; an edge leads from the node of
its first words to that of its last ones.  Every word of a text starts one phrase:
an edge, or, near the end of a piece of text, what is left of the piece.  Only
these are counted in the texts.  The count of a shorter phrase is the flow through
its node: the edges that leave it plus the pieces that end there.

A node that passes most of its flow on to one edge says nothing that the longer
phrase does not: it is merged into that edge.  At `merge_percent` 100 this merges
exactly the nodes on unbranched paths."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiflux.llm.words import mix, slices, utf8
from audiflux.session import work_folder
from audiflux.sinks.tables import written

TEXTS = 512  # texts whose phrases are combined before they are shuffled
SLOTS = 1 << 13
SAMPLE = 5000
SHARES = 64

_END, _NEXT_TEXT = b"\xff", b"\xfe"  # bytes that UTF-8 never uses
_CLEAN = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + b" " + _END * 10)


def _starts(max_words: int, hot: np.ndarray):
    """A function from batches of (lang, text) to the phrases that the words start,
    combined within a few hundred texts: (slot, depth, lang, words, phrases), one
    phrase a line, with a tab and its count if above 1.

    A phrase has the slot of its first word, a checksum, so all counts of phrases
    that begin with one word meet in one place.  Where `hot[1]` marks that slot, the
    first two words choose it, and so on.  Phrases of fewer than `depth` words may
    then have parts of their count in several slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS):
            text = _NEXT_TEXT.join(t.translate(_CLEAN) for t in utf8(batch["text"])) + _NEXT_TEXT
            spaced = text.replace(_END, b" \xff ").replace(_NEXT_TEXT, b" \xfe ")
            words = pa.array([w for w in spaced.split(b" ") if w], pa.binary()).dictionary_encode()
            known, code = words.dictionary, words.indices.to_numpy()
            checksum = np.array([crc32(w) for w in known.to_pylist()], np.uint64)
            next_text = code == known.index(_NEXT_TEXT).as_py()
            border = np.flatnonzero(next_text | (code == known.index(_END).as_py()))
            at = np.arange(len(code))
            length = np.minimum(border[np.searchsorted(border, at)] - at, max_words)
            langs = batch["lang"].dictionary_encode()
            lang = langs.indices.to_numpy()[np.cumsum(next_text) - next_text]
            for n in range(1, max_words + 1):
                first = np.flatnonzero(length == n)
                if not len(first):
                    continue
                key = lang[first].astype(np.int64)
                for k in range(n):
                    if (int(key.max()) + 1) * len(known) >= 1 << 63:
                        key = np.unique(key, return_inverse=True)[1]
                    key = key * len(known) + code[first + k]
                _, one, count = np.unique(key, return_index=True, return_counts=True)
                first = first[one]
                slot, depth = _slots([checksum[code[first + k]] for k in range(n)], hot)
                order = np.lexsort((depth, slot, lang[first]))
                first, count, slot, depth = first[order], count[order], slot[order], depth[order]
                phrase = pc.binary_join_element_wise(*[known.take(pa.array(code[first + k])) for k in range(n)], b" ").cast(pa.string())
                line = pc.if_else(pa.array(count > 1), pc.binary_join_element_wise(phrase, pa.array(count).cast(pa.string()), "\t"), phrase)
                group = np.flatnonzero(np.diff(lang[first], prepend=-1) | np.diff(slot, prepend=-1) | np.diff(depth, prepend=-1))
                lines = pa.ListArray.from_arrays(pa.array(np.append(group, len(first)), pa.int32()), line)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot[group], pa.int32()), pa.array(depth[group], pa.int32()), langs.dictionary.take(pa.array(lang[first[group]])),
                     pa.array(np.full(len(group), n, np.int32)), pc.binary_join(lines, "\n")], ["slot", "depth", "lang", "words", "phrases"])

    return run


def _slots(checksums: list[np.ndarray], hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slot, depth) of phrases, from the checksums of their words."""
    choice = mix(checksums[0])
    depth = np.ones(len(choice), np.int64)
    for d in range(1, len(hot)):
        deeper = (depth == d) & hot[d][(choice % np.uint64(SLOTS)).astype(np.int64)]
        depth[deeper] += 1
        if d < len(checksums):
            choice = np.where(deeper, mix(choice + checksums[d]), choice)
    return (choice % np.uint64(SLOTS)).astype(np.int64), depth


_STARTS = "slot INT, depth INT, lang STRING, words INT, phrases STRING"


def _hot_slots(texts: DataFrame, max_words: int) -> np.ndarray:
    """For each depth, which slots hold over a thousandth of the phrases, by a
    sample of at most `SAMPLE` texts.  This decides where phrases are counted, not
    which."""
    sample = written(texts.where(F.pmod(F.xxhash64("text"), F.lit(499)) == 0).limit(SAMPLE), work_folder(texts.sparkSession, "phrase-sample"))
    hot = np.zeros((max_words, SLOTS), bool)
    for depth in range(1, max_words):
        size = F.size(F.split("phrases", "\n"))
        found = sample.mapInArrow(_starts(max_words, hot), _STARTS).groupBy("slot", "depth").agg(F.sum(size).alias("n")).toPandas()
        busy = found[(found["depth"] == depth) & (found["n"] > max(found["n"].sum() / 1000, 100))]
        hot[depth, busy["slot"]] = True
    return hot


def _part(words: Column) -> Column:
    """The first `words` words of a phrase, or the last ones if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def phrase_counts(texts: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """(lang, words, phrase, count) of phrases of 1 to `max_words` words that
    occur at least `min_count` times in the texts of a language; the phrase of no
    words counts all of the language's words.

    Letters A-Z are lower-cased; phrases do not cross `. , ; : ! ?` or line ends."""
    known = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text") != "")
    starts = known.mapInArrow(_starts(max_words, _hot_slots(known, max_words)), _STARTS).repartition("slot")
    line, tab = F.col("line"), F.lit("\t")
    counts = starts.select("slot", "depth", "lang", "words", F.explode(F.split("phrases", "\n")).alias("line")).select(
        "slot", "depth", "lang", "words", F.substring_index(line, "\t", 1).alias("phrase"),
        F.when(F.contains(line, tab), F.substring_index(line, "\t", -1).cast("long")).otherwise(1).alias("count"))
    place = ["slot", "depth", "lang"]
    counts = counts.groupBy(*place, "words", "phrase").agg(F.sum("count").alias("count"))
    for k in range(max_words - 1, -1, -1):
        itself = F.struct("words", "phrase", "count")
        node = F.struct(F.lit(k).alias("words"), _part(F.lit(k)).alias("phrase"), "count")
        rare = (F.col("count") < min_count) & (F.col("words") >= F.col("depth"))
        rows = F.when(F.col("words") != k + 1, F.array(itself)).when(rare, F.array(node)).otherwise(F.array(node, itself))
        counts = counts.select(*place, F.explode(rows).alias("r")).select(*place, "r.*").groupBy(*place, "words", "phrase").agg(
            F.sum("count").alias("count"))
    counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= min_count) | (F.col("words") == 0))


def collocations(texts: DataFrame, max_words: int = 3, min_count: int = 10, merge_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's first `top` phrases of 2 to `max_words` words by score:
    (lang, rank, phrase, a, l, r, n, score).

    `texts` has columns lang and text; other columns are ignored, a null text is
    empty and a null lang reads `und`.  a counts the phrase, l and r the two parts
    of its weakest cut, n all words; the score is floor(1000000 a a / (l r)).
    Equal scores rank by a, then by the phrase's bytes.  Phrases that occur fewer than
    `min_count` times, and those of which `merge_percent` or more of the
    occurrences lie in one longer phrase that is counted, are left out."""
    counts = written(phrase_counts(texts, max_words, min_count), work_folder(texts.sparkSession, "phrase-counts"))
    phrases = counts.where(F.col("words") > 1)
    longer = phrases.where(F.col("words") > 2)
    first, last = _part(F.col("words") - 1), _part(1 - F.col("words"))
    strongest = longer.select("lang", F.explode(F.array(first, last)).alias("phrase"), "count").groupBy("lang", "phrase").agg(
        F.max("count").alias("edge"))
    kept = phrases.join(strongest, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("edge") < merge_percent * F.col("count"), F.lit(True)))

    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    part = counts.select("lang", "phrase", "count")
    parts = (
        cuts.withColumn("left", _part(F.col("k")))
        .withColumn("right", _part(F.col("k") - F.col("words")))
        .join(part.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    )
    score = F.expr("(1000000BD * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15))) div (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # In shares first, so that no task sorts all phrases of a language.
    for share in ([F.pmod(F.xxhash64("phrase"), F.lit(SHARES))], []):
        order = Window.partitionBy("lang", *share).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where(F.col("words") == 0).select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
