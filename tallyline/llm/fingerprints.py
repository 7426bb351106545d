"""I-Match fingerprints: hashes of the telling terms of a text.

Terms that most texts have, or hardly any, say little about what a text is.
Those between, by inverse document frequency, form the lexicon. A fingerprint
has one hash for each of several random parts of the lexicon, taken over the
text's distinct terms in that part in sorted order. An edit changes only the
hashes of the parts whose terms it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Shares of all documents between which a term belongs to the lexicon. The lower one
# also bounds the lexicon: it has at most (distinct terms of a mean text) / (this share) terms.
LEAST_SHARE = 0.005
MOST_SHARE = 0.1
# Text that one ordered run of documents holds.
RUN_BYTES = 32 * 1024 * 1024
# Runs, at most; in a larger corpus each run holds more. Their bounds are part of the query plan.
MAX_RUNS = 20_000

# 32 parts that make up the lexicon, and 32 of an eighth of their size for texts with many terms.
_PARTS = """flatten(transform(
    flatten(transform(
        array({terms}, transform(filter({terms}, t -> (t & 7L) = 0L), t -> shiftright(t, 3))),
        some -> transform(sequence(0L, 3L), p -> filter(some, t -> (t & 3L) = p)))),
    some -> transform(sequence(0L, 28L, 4L), p -> filter(some, t -> (t & 28L) = p))))"""


def _unused(columns: list[str]) -> str:
    """A beginning that no column's name has, for columns that are needed for a moment."""
    start = "own_"
    while any(c.lower().startswith(start) for c in columns):
        start += "_"
    return start


def _terms(text: Column) -> Column:
    """Hashes of the distinct words of a text."""
    hashes = F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> list[int]:
    """Hashes of the terms that occur in a share of the documents between ``least`` and ``most``."""
    n = docs.count()
    counts = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    return sorted(row.term for row in counts.where((F.col("count") >= least * n) & (F.col("count") <= most * n)).select("term").collect())


def add_fingerprint(rows: DataFrame, text: str, name: str, terms: list[int]) -> DataFrame:
    """Adds the fingerprint of the column ``text``: an array of hashes, null for a part of which the text has no term.

    A text without any term of the lexicon is described by all of its terms; a
    null text has a null fingerprint. A column that is called ``name`` already
    is replaced, all others stay.
    """
    start = _unused([*rows.columns, name])
    hashes, known, own, parts = (start + c for c in ("hashes", "known", "terms", "parts"))
    chosen = F.expr(f"filter({hashes}, t -> t IN ({', '.join(map(str, terms))}))") if terms else F.expr(f"filter({hashes}, t -> false)")
    return (rows.withColumn(hashes, _terms(F.col(text)))
            .withColumn(known, chosen)
            .withColumn(own, F.sort_array(F.when(F.size(known) > 0, F.col(known)).otherwise(F.col(hashes))))
            .withColumn(parts, F.expr(_PARTS.format(terms=own)))
            .withColumn(name, F.expr(f"transform({parts}, part -> if(size(part) = 0, NULL, xxhash64(part)))"))
            .drop(hashes, known, own, parts))


def likeness(a: str, b: str) -> Column:
    """Of the parts that either fingerprint describes, the share with equal hashes; 1 if neither describes any."""
    same = F.expr(f"size(filter(zip_with({a}, {b}, (x, y) -> x = y), e -> e))")
    either = F.expr(f"size(filter(zip_with({a}, {b}, (x, y) -> x IS NOT NULL OR y IS NOT NULL), e -> e))")
    return F.when(either == 0, 1.0).otherwise(same / either)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits for each part, or dashes."""
    return F.expr(f"array_join(transform({fingerprint}, h -> coalesce(lpad(hex(h), 16, '0'), '----------------')), '')")


def _run_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds are at most ``doc_id``, looked up in two steps."""
    if not bounds:
        return F.lit(0)
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    array = lambda values: F.expr(f"array({', '.join(f'{v}L' for v in values)})")
    passed = F.size(F.filter(array([g[0] for g in groups]), lambda b: b <= doc_id))
    table = F.array(*[array(g) for g in groups])
    return F.when(passed > 0, (passed - 1) * width + F.size(F.filter(F.element_at(table, F.greatest(passed, F.lit(1))), lambda b: b <= doc_id))).otherwise(0)


def with_next(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text and others) with the columns of the one that follows by descending doc_id.

    They are named next_text and so on. The first document follows the last.

    The ids are cut into runs that are ordered one by one; the first document
    of each run is also put at the end of the run before, whose last document
    needs it. Null ids come last; rows that share an id are ordered by text.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    runs = min(MAX_RUNS, 1 + size // RUN_BYTES)
    bounds = docs.agg(F.percentile_approx("doc_id", [k / runs for k in range(1, runs)], max(10_000, 4 * runs))).first()[0] if runs > 1 else []
    start = _unused(docs.columns)
    run, copy, top, into = (start + c for c in ("run", "copy", "top", "into"))
    placed = docs.withColumn(run, _run_of(F.col("doc_id"), sorted(set(bounds or []))))
    # One row for each run, the latest first.
    tops = placed.groupBy(run).agg(F.max("doc_id").alias(top)).orderBy(F.desc(run)).collect()
    heads = spark.createDataFrame([(r[top], before[run]) for r, before in zip(tops, tops[-1:] + tops[:-1])], f"{top} bigint, {into} int")
    # One row for each run, of which there are at most MAX_RUNS.
    copies = docs.join(F.broadcast(heads), docs["doc_id"].eqNullSafe(heads[top])).select(*docs.columns, F.col(into).alias(run), F.lit(True).alias(copy))
    order = Window.partitionBy(run).orderBy(copy, F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return (placed.withColumn(copy, F.lit(False)).unionByName(copies)
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in docs.columns]).where(~F.col(copy)).drop(run, copy))
