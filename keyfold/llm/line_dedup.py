"""Removes repeated runs of lines, found by distributed prefix doubling over line ids.

Every line is a symbol.  Doubling names the runs of 1, 2, 4, ... lines so that
two runs get the same name exactly when they are equal: a run of 2^(k+1) lines
is the pair of names of its halves.  Positions with one name are an interval of
the suffix array of all line sequences whose common prefix has that length.
Any run is then identified by the names of the two power-of-two runs that
cover it, so equal runs of any length meet in one aggregate.

Only lines that occur twice, in stretches long enough to hold a run worth
removing, take part, and doubling stops at the longest run that is needed to
reach ``MIN_WORDS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents, small_side
from keyfold.session import ensure_checkpoint_dir

MIN_WORDS = 50


def _repeated_stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur twice or more, in unbroken stretches of at least ``min_words`` words.

    ``before`` counts the words of the stretch ahead of the line.  White space of
    any kind ends a word, and a line counts as one word at least.
    """
    lines = texts.select("doc", "id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).select(
        "doc", "id", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        F.greatest(F.lit(1), F.regexp_count("line", F.lit(r"[^\x20\x09-\x0D]+"))).alias("words"))
    repeated = (lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("h1", "h2", F.monotonically_increasing_id().alias("name")).checkpoint())
    lines = lines.join(small_side(repeated, 24), ["h1", "h2"]).dropDuplicates(["doc", "id", "pos"])
    in_doc = Window.partitionBy("doc", "id").orderBy("pos")
    stretch = Window.partitionBy("doc", "id", "stretch")
    return (lines.withColumn("stretch", F.col("pos") - F.row_number().over(in_doc))
            .withColumn("total", F.sum("words").over(stretch)).where(F.col("total") >= min_words)
            .withColumn("before", F.sum("words").over(stretch.orderBy("pos")) - F.col("words"))
            .select("doc", "id", "stretch", "pos", "words", "before", "total", "name",
                    F.monotonically_increasing_id().alias("place")).checkpoint())


def _runs_to_test(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from each line on, and up to each line.

    Every repeated run of that many words is a union of such runs, and how many
    lines one takes depends on its own lines only, so equal runs are cut alike.
    """
    w = Window.partitionBy("doc", "id", "stretch").orderBy("before")
    up_to = Window.partitionBy("doc", "id", "stretch").orderBy("after")
    runs = (lines.withColumn("after", F.col("before") + F.col("words"))
            .withColumn("down", F.count(F.lit(1)).over(w.rangeBetween(0, min_words - 1)))
            .withColumn("up", F.count(F.lit(1)).over(up_to.rangeBetween(1 - min_words, 0))))
    return runs.select("doc", "id", F.explode(F.array(
        F.when(F.col("total") - F.col("before") >= min_words, F.struct(F.col("pos").alias("first"), F.col("down").alias("n"))),
        F.when(F.col("after") >= min_words, F.struct((F.col("pos") - F.col("up") + 1).cast("int").alias("first"), F.col("up").alias("n"))),
    )).alias("r")).where("r is not null").select("doc", "id", "r.*").distinct().checkpoint()


def _named(lines: DataFrame, longest: int) -> tuple[DataFrame, int]:
    """The lines with the names of the runs of 1, 2, 4, ... lines that start there; null once a run is unique."""
    in_stretch = Window.partitionBy("doc", "id", "stretch").orderBy("pos")
    names = lines.select("doc", "id", "stretch", "pos", "place", F.col("name").alias("name0"))
    level = 0
    while 2 << level <= longest:
        this, following = f"name{level}", f"name{level + 1}"
        names = names.withColumn("second", F.lead(this, 1 << level).over(in_stretch))
        pairs = (names.where(F.col(this).isNotNull() & F.col("second").isNotNull()).groupBy(this, "second")
                 .agg(F.min("place").alias(following), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint())
        # Places without a pair get a key of their own, so that they do not all meet in one task.
        paired = F.col(this).isNotNull() & F.col("second").isNotNull()
        names = (names.withColumn("first", F.when(paired, F.col(this)).otherwise(-1 - F.col("place")))
                 .join(pairs.withColumnRenamed(this, "first"), ["first", "second"], "left").drop("first", "second").checkpoint())
        level += 1
    return names, level


def repeated_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, id, runs): the line runs of each document that repeat an earlier run.

    ``runs`` lists maximal runs as (first, last) line numbers from 0.  Earlier
    means a smaller id, or the same document further up.  ``doc`` is a hash of
    id and text, so rows that repeat an id with another text stay apart.
    """
    texts = documents.select(F.xxhash64(id_column, text_column).alias("doc"), F.col(id_column).alias("id"),
                             F.col(text_column).alias("text"))
    lines = _repeated_stretches(texts, min_words)
    runs = _runs_to_test(lines, min_words)
    names, top = _named(lines, runs.agg(F.max("n")).first()[0] or 1)
    level = F.floor(F.log2("n") + 1e-9).cast("int")
    at = names.select("doc", "id", "pos", F.array(*[f"name{k}" for k in range(top + 1)]).alias("names"))
    runs = (runs.withColumn("level", level).withColumn("pos", F.col("first"))
            .join(at, ["doc", "id", "pos"]).withColumn("head", F.get("names", "level")).drop("names", "pos")
            .withColumn("pos", (F.col("first") + F.col("n") - F.pow(F.lit(2), F.col("level"))).cast("int"))
            .join(at, ["doc", "id", "pos"]).withColumn("tail", F.get("names", "level"))
            .where(F.col("head").isNotNull() & F.col("tail").isNotNull())
            .select("doc", "id", "first", "n", "head", "tail").checkpoint())
    same = ["n", "head", "tail"]
    earliest = (runs.groupBy(*same).agg(F.min(F.struct("id", "doc", "first")).alias("kept"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").drop("copies").checkpoint())
    later = (runs.join(earliest, same).where(F.struct("id", "doc", "first") != F.col("kept"))
             .select("doc", "id", "first", (F.col("first") + F.col("n") - 1).cast("int").alias("last")))
    ahead = Window.partitionBy("doc", "id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("doc", "id").orderBy("first", "last")
    return (later.withColumn("opens", (F.col("first") > F.coalesce(F.max("last").over(ahead), F.lit(-2)) + 1).cast("int"))
            .withColumn("run", F.sum("opens").over(so_far))
            .groupBy("doc", "id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("doc", "id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")))


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of line runs of ``min_words`` words or more.

    All columns stay; ``removed_runs`` is added, listing the (first, last)
    line numbers taken out of the stored text (empty if none).  The first copy
    of every run stays.  A text that consists of copies only becomes empty; null
    and empty texts stay as they are.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    runs = repeated_runs(documents, id_column, text_column, min_words).select(
        F.col("doc").alias("_doc"), F.col("runs").alias("_runs")).checkpoint()
    kept = F.filter(F.split(text_column, "\n"), lambda _, i: ~F.exists("_runs", lambda r: i.between(r["first"], r["last"])))
    columns = [c for c in documents.columns if c != "removed_runs"]
    return (documents.withColumn("_doc", F.xxhash64(id_column, text_column))
            .join(small_side(runs, 64), "_doc", "left")
            .withColumn(text_column, F.when(F.col("_runs").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n")))
            .select(*columns, F.coalesce("_runs", F.array().cast("array<struct<first:int,last:int>>")).alias("removed_runs")))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated line runs."""
    return remove_repeated_lines(read_documents(spark, tables_dir))
