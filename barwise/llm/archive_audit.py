"""Find damaged records in copies of a web archive with hash trees.

An archive is a set of files; each file is a sequence of WARC records with known
offsets. The hashes of neighbouring records are hashed together, sixteen at a
time, up to one root for the archive. Records that only one copy has are part of
its tree, so copies with equal roots are equal. Where roots differ, only the
branches that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm import tables

RECORDS_PER_FILE = 1024
CHILDREN = 16


def warc_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pages (page_id, url, html) as WARC resource records: file, offset, length, page_id and record.

    ``date`` is when the pages were captured; the format asks for one. Files hold
    about a thousand records in order of page_id. A null url or page is empty;
    equal page_ids keep all their rows.
    """
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    lines = [
        F.lit("WARC/1.0"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(html).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n"))
    files = max(1, -(-pages.count() // RECORDS_PER_FILE))
    made = pages.select("page_id", record.alias("record")).select("page_id", "record", F.octet_length("record").cast("long").alias("length"), F.pmod(F.xxhash64("page_id"), F.lit(files)).alias("file"))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return made.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "page_id", "record")


def record_leaves(records: DataFrame, index: DataFrame) -> DataFrame:
    """Hash of every indexed byte range of one copy.

    ``records`` needs file, offset and record; ``index`` has file, offset and
    ``at``, the place of the range in its file. Returns level 0 of a tree: node
    (file, at) and hash. A range that the copy lacks has no row.
    """
    leaf = F.sha2(F.concat_ws(":", F.col("offset").cast("string"), "record"), 256)
    return records.select("file", "offset", leaf.alias("hash")).join(index.select("file", "offset", "at"), ["file", "offset"]).select("file", "at", "hash")


def _parents(nodes: DataFrame, file: Column, at: Column) -> DataFrame:
    """One level up: the ordered hashes of up to sixteen children, hashed together."""
    children = F.sort_array(F.collect_list(F.struct("file", "at", "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["file"].cast("string"), c["at"].cast("string"), c["hash"])), ",")
    return nodes.groupBy(file.alias("up_file"), at.alias("up_at")).agg(F.sha2(joined, 256).alias("hash")).select(F.col("up_file").alias("file"), F.col("up_at").alias("at"), "hash")


def _levels_above(nodes: int) -> int:
    """How many levels join so many nodes into one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // CHILDREN), levels + 1
    return levels


def hash_tree(leaves: DataFrame, files: int, file_levels: int) -> list[DataFrame]:
    """Levels of the tree from the records up to the archive's root.

    Each file has its own subtree of ``file_levels`` levels above its records;
    above those, files are joined in groups of sixteen.
    """
    levels = [tables.stored(leaves, "tree")]
    for _ in range(file_levels):
        levels.append(tables.stored(_parents(levels[-1], F.col("file"), F.expr(f"at div {CHILDREN}")), "tree"))
    while files > 1:
        levels.append(tables.stored(_parents(levels[-1], F.expr(f"file div {CHILDREN}"), F.lit(0).cast("long")), "tree"))
        files = -(-files // CHILDREN)
    return levels


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Nodes whose hashes differ, or that only one tree has."""
    both = one.withColumnRenamed("hash", "expected").join(other.withColumnRenamed("hash", "found"), ["file", "at"], "full")
    return both.where(~F.col("expected").eqNullSafe(F.col("found")))


def damaged_records(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Records of ``copy`` that differ from ``original`` (both as from ``warc_records``).

    Returns file, offset, length, page_id and damage: ``changed``, ``missing``
    or, for a record at a place where the original has none, ``extra``. A record
    that moved is missing at its old place and extra at the new one. Equal
    copies give no rows.
    """
    tables.prepare(original.sparkSession)
    place = F.row_number().over(Window.partitionBy("file").orderBy("offset")).cast("long") - 1
    extra = copy.join(original.select("file", "offset"), ["file", "offset"], "left_anti")
    ranges = original.select("file", "offset", "length", "page_id").union(extra.select("file", "offset", "length", "page_id"))
    index = tables.stored(ranges.withColumn("at", place), "archive-index")
    last_file, last_place = index.agg(F.max("file"), F.max("at")).first()
    file_levels = _levels_above((last_place or 0) + 1)
    trees = [hash_tree(record_leaves(records, index), (last_file or 0) + 1, file_levels) for records in (original, copy)]
    top = len(trees[0]) - 1
    wrong = tables.stored(_differing(trees[0][top], trees[1][top]), "differing")
    for level in range(top - 1, -1, -1):
        if wrong.isEmpty():  # equal roots: nothing below them differs
            break
        if level >= file_levels:
            parent = (F.expr(f"file div {CHILDREN}"), F.lit(0).cast("long"))
        else:
            parent = (F.col("file"), F.expr(f"at div {CHILDREN}"))
        above = wrong.select(F.col("file").alias("up_file"), F.col("at").alias("up_at"))
        one, other = (
            tree[level].withColumns({"up_file": parent[0], "up_at": parent[1]}).join(above, ["up_file", "up_at"], "left_semi").select("file", "at", "hash")
            for tree in trees
        )
        wrong = tables.stored(_differing(one, other), "differing")
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return wrong.join(index, ["file", "at"]).select("file", "offset", "length", "page_id", damage.alias("damage"))
