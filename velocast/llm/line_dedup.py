"""Removal of repeated line runs, by prefix doubling over the suffixes of line sequences.

Every line starts a suffix of its document. Suffixes with the same first ``2**k`` lines
lie together in the suffix array and share a name, that of the earliest of them. Names for twice the
length follow from pairs of names, as in the construction of a suffix array by prefix doubling. A
suffix that shares its name with no other drops out.

From each line, the shortest run of at least ``min_words`` words is looked up: its first and
last ``2**k`` lines overlap and name it exactly. Suffixes with the same run form an interval of the array
whose longest common prefix holds at least that run. All but the earliest are later copies. Overlapping
runs join, so a maximal repeated run is removed as a whole.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.storage import joined_to_summary, stored, table

MIN_WORDS = 50


def line_suffixes(documents: DataFrame, min_words: int) -> DataFrame:
    """A row for each line: ``doc_id, line``, its 128-bit identity, and how many lines from it (``ahead``)
    and up to it (``behind``) make ``min_words`` words; null where the document has too few. Blank lines
    have no words but count as lines."""
    lines = documents.where("doc_id is not null and text is not null").select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = F.regexp_count("content", F.lit(r"[^\s\p{Z}]+"))
    lines = lines.select("doc_id", "line", F.xxhash64("content").alias("one"),
                         F.xxhash64(F.lit(1), "content").alias("two"), words.cast("long").alias("words"))
    document = Window.partitionBy("doc_id")
    lines = lines.withColumn("stop", F.sum("words").over(document.orderBy("line"))).withColumn(
        "start", F.col("stop") - F.col("words"))
    # The frames may begin or end with blank lines around the line itself, so the outermost line counts, not the row's order.
    onward = document.orderBy("start").rangeBetween(0, min_words - 1)
    back = document.orderBy("stop").rangeBetween(1 - min_words, 0)
    enough = lambda stop, start: stop - start >= min_words
    return lines.select(
        "doc_id", "line", "one", "two",
        F.when(enough(F.max("stop").over(onward), F.col("start")), F.max("line").over(onward) - F.col("line") + 1).alias("ahead"),
        F.when(enough(F.col("stop"), F.min("start").over(back)), F.col("line") - F.min("line").over(back) + 1).alias("behind"))


def named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``name``, the earliest ``doc_id, line`` among the rows with equal keys; rows alone with their keys drop out."""
    earliest = rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "line")).alias("name"), F.count("*").alias("n"))
    return joined_to_summary(rows, earliest.where("n > 1").drop("n"), keys).drop(*keys)


def later_copies(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Spans of lines ``doc_id, first, last`` that repeat an earlier run of at least ``min_words`` words. Spans may overlap."""
    level = stored(named(line_suffixes(documents, min_words), ["one", "two"]), "line_names")
    runs = stored(
        level.where("ahead is not null").select("doc_id", F.col("line"), F.col("ahead").alias("lines"))
        .union(level.where("behind is not null").select("doc_id", F.col("line") - F.col("behind") + 1, "behind"))
        .distinct(), "line_runs")
    level = level.select("doc_id", "line", "name")
    longest = runs.agg(F.max("lines")).first()[0] or 1
    found, length = None, 1
    while length <= longest:
        head = level.withColumnRenamed("name", "head")
        tail = level.select("doc_id", (F.col("line")).alias("tail_line"), F.col("name").alias("tail"))
        asked = (runs.where(F.col("lines").between(length, 2 * length - 1)).join(head, ["doc_id", "line"])
                 .withColumn("tail_line", F.col("line") + F.col("lines") - length).join(tail, ["doc_id", "tail_line"]))
        asked = stored(asked.select("doc_id", "line", "lines", "head", "tail", F.col("lines").alias("size")), "run_names")
        copies = named(asked, ["size", "head", "tail"])
        copies = copies.where(F.struct("doc_id", "line") > F.col("name")).select(
            "doc_id", F.col("line").alias("first"), (F.col("line") + F.col("lines") - 1).alias("last"))
        found = copies if found is None else found.union(copies)
        after = Window.partitionBy("doc_id").orderBy("line").rangeBetween(length, length)
        pairs = level.withColumn("next", F.first("name").over(after)).where("next is not null")
        level = stored(named(pairs.withColumnRenamed("name", "own"), ["own", "next"]), "line_names")
        length *= 2
    return found


def remove_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of repeated line runs from ``text``; all other columns pass through.

    Of each run of whole lines with at least ``min_words`` words (parts between white space) that occurs more than once
    in the corpus, the copy with the smallest ``doc_id``, and there the first, stays. Adds ``removed_lines`` as a
    last column. Null texts and texts without such a run are unchanged; a text that is all copies becomes empty.
    ``doc_id`` must be unique; rows without one are unchanged.
    """
    spans = later_copies(documents, min_words)
    before = Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True)).cast("int")
    island = F.sum("new").over(Window.partitionBy("doc_id").orderBy("first", "last"))
    merged = (spans.withColumn("new", starts).withColumn("island", island)
              .groupBy("doc_id", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("gone")))
    rows = documents.select(F.struct("*").alias("row")).join(
        merged, F.col("row.doc_id") == F.col("doc_id"), "left")
    # What stays lies between the end of one span and the start of the next.
    edge = lambda at: F.array(F.struct(at.alias("first"), (at - 1).alias("last")))
    lines = F.split("row.text", "\n")
    begins = F.concat(edge(F.lit(0)), F.col("gone"))
    ends = F.concat(F.col("gone"), edge(F.size(lines)))
    kept = F.zip_with(begins, ends, lambda a, b: F.slice(lines, a["last"] + 2, b["first"] - a["last"] - 1))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(kept), "\n"))
    removed = F.aggregate("gone", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    return rows.select(*(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns),
                       F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without later copies of line runs, and how many lines it lost."""
    return remove_repeated_runs(table(spark, sf_dir, "documents").select("doc_id", "text"))
