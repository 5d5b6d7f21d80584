"""Secrets in texts, told apart by how many owners in the corpus share them.

Patterns find candidates: assigned passwords and tokens, access keys, long hex
runs, and bare tokens that mix letters and digits.  Each candidate value is
hashed and counted over the whole corpus by distinct repositories and owners.
A value that many owners or many repositories hold is a copied example; one that
few hold looks like a live credential.  Bare tokens are reported only when they look live, since
only their ownership tells them from harmless identifiers.

Built-in expressions only; values are counted per owner before they are
counted over all owners, so a value that a third of all rows holds is no
bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.tables import staged

#: Kinds in the order in which spans that start together are listed.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
BARE = r"(?<![A-Za-z0-9_+/.=-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[A-Za-z0-9_+-]{24,}+(?![/.])"
KINDS = (("assign", ASSIGNED, 2), ("access", ACCESS_KEY, 0), ("hex", HEX, 0), ("bare", BARE, 0))
_SHORTEST = {"assign": 12}  # characters of a value


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """All matches of a pattern as (gap before it, its length, its value's length and hash)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    lengths = lambda texts: F.transform(texts, F.char_length)
    parts = F.arrays_zip(lengths(F.split(text, pattern, -1)).alias("gap"), lengths(found).alias("length"),
                         lengths(values).alias("value_length"), F.transform(values, lambda v: F.xxhash64(v)).alias("value"))
    return F.when(F.regexp_like(text, F.lit(pattern)), parts)


def candidates(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``row, rank, kind, start, end, value`` of every candidate.

    Places are in code points.  Bare tokens that overlap another kind are left out.
    Each text is searched once for each pattern; only lengths and hashes leave
    that step, and running sums over them give the places, so the work grows
    in proportion to the number of matches.
    """
    found = docs.select(*keep, *[_matches(F.col(text), *kind).alias(kind[0]) for kind in KINDS])
    found = found.filter(F.coalesce(*[F.size(kind) > 0 for kind, _, _ in KINDS], F.lit(False)))
    found = staged(found.withColumn("row", F.monotonically_increasing_id()), "candidates")
    spans = None
    for rank, (kind, _, _) in enumerate(KINDS):
        own = found.select(*keep, "row", F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.posexplode(kind).alias("at", "m"))
        own = own.filter("m.length IS NOT NULL")  # the last piece of a text has no match behind it
        spans = own if spans is None else spans.unionByName(own)
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(Window.partitionBy("row", "rank").orderBy("at"))
    spans = spans.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.col("m.length"))
    for kind, shortest in _SHORTEST.items():
        spans = spans.filter((F.col("kind") != kind) | (F.col("m.value_length") >= shortest))
    known = F.col("kind") != "bare"
    in_order = Window.partitionBy("row").orderBy("start")
    reached = F.max(F.when(known, F.col("end"))).over(in_order)
    following = F.min(F.when(known, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    overlaps = (reached > F.col("start")) | (following < F.col("end"))
    spans = spans.withColumn("_clear", known | ~F.coalesce(overlaps, F.lit(False))).filter("_clear")
    return spans.select(*keep, "row", "rank", "kind", "start", "end", F.col("m.value").alias("value"))


def owner_counts(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """(value, repositories, owners) of every candidate value, each counted once."""
    values = found.select("value", F.col(owner).alias("_owner"), F.col(repository).alias("_repository"))
    per_owner = values.distinct().groupBy("value", "_owner").agg(F.count("*").alias("n"))
    return per_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = 4, example_repositories: int = 20) -> DataFrame:
    """(doc_id, text_key, secrets) of each distinct document that holds a secret.

    ``text_key`` is the text's 64-bit hash, so that repeated ids with different
    texts stay apart.  A secret has start and end in code points, kind, the
    number of repositories and owners that hold its value, and ``live``, false
    if these are at least ``example_repositories`` or ``example_owners``.
    Null and empty texts hold none; a null owner counts as one owner.
    """
    searched = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.col(repository).alias("_repo"),
                           F.col(owner).alias("_own"))
    found = staged(candidates(searched, ["doc_id", "text_key", "_repo", "_own"]), "spans")
    counts = owner_counts(found, "_repo", "_own")
    spans = found.select("doc_id", "text_key", "rank", "kind", "start", "end", "value").distinct()
    judged = spans.join(counts, "value").withColumn(
        "live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
    kept = judged.filter((F.col("kind") != "bare") | F.col("live"))
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    kept = kept.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    span = F.struct("start", "rank", "kind", "end", "live", "repositories", "owners", "reached")
    return kept.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(span)).alias("secrets"))


def with_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``secrets`` from :func:`find_secrets`, an empty list where there are none.

    A column of that name is replaced.  A text is only shuffled if it is used afterwards; rows are matched by its hash.
    """
    found = find_secrets(docs, **options).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key", "secrets": "_secrets"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.col("_text_key"))
    joined = docs.withColumn("_key", F.xxhash64("text")).join(found, same, "left")
    return joined.select(*[docs[c] for c in docs.columns if c != "secrets"], F.coalesce("_secrets", F.array()).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each run of overlapping ``secrets`` in ``text`` replaced by a mark.

    The mark tells a copied example from a live credential.  Texts are cut into
    characters once, so that the work doesn't grow with the number of secrets.
    """
    holding = F.size("secrets") > 0
    docs = docs.withColumn("_chars", F.when(holding, F.split("text", "")))
    part = lambda start, end: F.array_join(F.slice("_chars", start + 1, end - start), "")
    first = F.filter("secrets", lambda s: s["start"] >= s["reached"])
    marked = F.transform(first, lambda s: F.concat(part(s["reached"], s["start"]), F.when(s["live"], "[secret]").otherwise("[example secret]")))
    rest = part(F.array_max(F.transform("secrets", lambda s: s["end"])), F.size("_chars"))
    return docs.withColumn("text", F.when(holding, F.concat(F.array_join(marked, ""), rest)).otherwise(F.col("text"))).drop("_chars")
