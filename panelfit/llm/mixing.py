"""Mix sources to target weights by capped water-filling.

Each source is to give words in proportion to its weight, but no more than
``max_epochs`` times what it has.  Sources above that are clamped there, and what
they leave is shared out among the others by weight, until no source is above.
A target is then met exactly: all documents of a source are repeated as often as
fits whole, and for the rest documents are taken in a seeded order, of which the last gives only as
many words as are still missing.  Everything is DataFrame expressions; the
place in the seeded order where the last repetition ends is found in two
histograms, so no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.llm.tasks import WORD_PATTERN, beside
from panelfit.session import cut_lineage

#: Bits of the seeded order that each histogram resolves.
ORDER_BITS = 10


def words_in(text: str | Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words) and ``place`` (a seeded pseudo-random place in the order of taking)."""
    return docs.withColumns({"size": words_in("text"), "place": F.xxhash64(F.lit(seed), "doc_id", "text")})


def fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: ``share`` of
    all words dealt out by weight, at most ``max_epochs`` times a source's size."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, clamped = share * (total or 0) / (weights or 1), -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        n, taken, free = sources.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == clamped or not free:
            break
        clamped, level = n, (share * total - (taken or 0.0)) / free
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)).cast("double"))


def _ends(groups: DataFrame, order: str) -> DataFrame:
    """Of each source's groups, in order, the one in which its ``rest`` runs out, with what is left for it."""
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = groups.withColumn("before", before).where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("n")))
    return found.withColumn("rest", F.col("rest") - F.col("before")).drop("before", "n")


def repetitions(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with, per source, ``whole`` repetitions of everything, then one more of all documents before
    ``last_place``, and ``last_words`` of the document there."""
    size = F.greatest("source_size", F.lit(1))
    whole = F.floor(F.col("target") / size)
    targets = cut_lineage(targets.withColumn("whole", whole).withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))
    left, keys = targets.select("source", "rest"), []
    for level in (1, 2):
        key = f"bin{level}"
        sized = sized.withColumn(key, F.shiftright("place", 64 - level * ORDER_BITS))
        groups = _join_sources(sized, left, keys).groupBy("source", "rest", key).agg(F.sum("size").alias("n"))
        left, keys = _ends(groups, key), [key]
    places = _join_sources(sized, left, keys).groupBy("source", "rest", "place").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows"))
    last = _ends(places, "place").select(F.col("source").alias("of"), F.col("place").alias("last_place"), F.floor(F.col("rest") / F.col("rows")).alias("last_words"))
    return targets.join(last, targets["source"].eqNullSafe(last["of"]), "left").drop("of", "rest")


def _join_sources(df: DataFrame, sources: DataFrame, keys: list[str]) -> DataFrame:
    right = sources.withColumnsRenamed({c: f"_{c}" for c in ["source", *keys]})
    on = df["source"].eqNullSafe(right["_source"])
    for k in keys:
        on = on & (df[k] == right[f"_{k}"])
    return df.join(beside(right), on).drop("_source", *[f"_{k}" for k in keys])


def mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target``, ``copies`` (whole repetitions) and ``part`` (words of one more, cut short)."""
    place, last = F.col("place"), F.col("last_place")
    more = F.coalesce(place < last, F.lit(False)).cast("long")
    part = F.when(place == last, F.least("last_words", "size")).otherwise(F.lit(0)).cast("long")
    return _join_sources(sized, plan, []).withColumns({"copies": F.col("whole") + more, "part": part}).drop("whole", "last_place", "last_words")


def mixing_plan(sized: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0) -> DataFrame:
    """What :func:`mix` needs to know of each source.

    ``sized`` comes from :func:`measured`; ``weights`` has ``source``,
    ``source_size`` and ``weight``, one row per source, null being a source like
    any other.  A source of no words has target 0.  Repeated rows that fall on the last place
    share its words evenly.  Reruns agree."""
    return repetitions(sized.select("source", "size", "place"), fill(weights, share, max_epochs))


def first_words(text: str | Column, n: str | Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it was."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), F.col(n).cast("int") if isinstance(n, str) else n.cast("int")), "")


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself, in the columns of ``docs``: one row per repetition of a document, the last of a source cut short."""
    rows = measured(docs.select("doc_id", "source", "text", F.struct("*").alias("row")))
    mixed = mix(rows, plan).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int"))))
    text = F.when(F.col("copy") > 0, F.col("text")).otherwise(first_words("text", "part"))
    mixed = mixed.where("copy > 0 or part > 0").withColumn("text", text)
    return mixed.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
